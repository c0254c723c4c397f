-- uses: conformance
SELECT row_id, len(bad_columns) = 0 AS conforms, bad_columns FROM conformance
