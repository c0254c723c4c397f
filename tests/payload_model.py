"""Pure-Python reference implementation of payload validation, used to verify the Spark version."""

import json
import re
from datetime import datetime
from decimal import Decimal

from cardsieve.rules import CURRENCIES

_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d{1,9})?)?(Z|[+-](?P<offset>\d\d:[0-5]\d))?)?",
    re.ASCII,
)


def _reject_duplicate_keys(pairs: list[tuple]) -> dict:
    if len(dict(pairs)) < len(pairs):
        raise ValueError("repeated key")
    return dict(pairs)


def _is_valid_timestamp(text: str) -> bool:
    match = _TIMESTAMP_PATTERN.fullmatch(text)
    try:
        return bool(
            match
            and (match["offset"] or "") <= "18:00"
            and datetime.fromisoformat(text)
        )
    except ValueError:
        return False


def _field_errors(fields: dict) -> list[str]:
    def get_typed_field(key: str, expected_type: type) -> object:
        return fields[key] if isinstance(fields.get(key), expected_type) else None

    tx_id, card_id, merchant_id, timestamp = (
        get_typed_field(key, str)
        for key in ("tx_id", "card_id", "merchant_id", "timestamp")
    )
    amount, lat, lon = (
        get_typed_field(key, Decimal) for key in ("amount", "lat", "lon")
    )
    tx_id_hex = re.sub("urn:|uuid:", "", tx_id or "").strip("{}").replace("-", "")
    failures = {
        "tx_id_type": tx_id is None,
        "tx_id_format": not re.fullmatch("[0-9a-fA-F]{32}", tx_id_hex),
        "card_id_type": "card_id" in fields and card_id is None,
        "card_id_format": not re.fullmatch("CARD-[A-Z0-9]{8}", card_id or ""),
        "amount_type": amount is None,
        "amount_range": not 0 < float(amount or 0) < 1e6,
        "merchant_blank": not (merchant_id or "").strip(),
        "currency_type": isinstance(fields.get("currency"), list | dict),
        "currency_value": fields.get("currency") not in CURRENCIES,
        "lat_type": lat is None,
        "lon_type": lon is None,
        "lat_range": abs(float(lat or 0)) > 90,
        "lon_range": abs(float(lon or 0)) > 180,
        "timestamp_missing": "timestamp" not in fields,
        "timestamp_type": timestamp is None,
        "timestamp_format": not _is_valid_timestamp(timestamp or ""),
    }
    return [code for code, failed in failures.items() if failed]


def first_error_code(payload: bytes) -> str | None:
    """Return the error code of the first failed check, or None if the payload is valid."""
    try:
        fields = json.loads(
            payload.decode(),
            parse_float=Decimal,
            parse_int=Decimal,
            parse_constant=int,
            object_pairs_hook=_reject_duplicate_keys,
        )
    except UnicodeDecodeError:
        return "bad_utf8"
    except ValueError:
        return "bad_json"
    return (
        next(iter(_field_errors(fields)), None)
        if isinstance(fields, dict)
        else "not_object"
    )
