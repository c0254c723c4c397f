"""URL host and path extraction, without decoding or validation."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, translate

from cardsieve.functions import ColumnOrName

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def normalise_host(host: ColumnOrName) -> Column:
    """Lowercase the ASCII letters in a host name."""
    return translate(host, ascii_uppercase, ascii_lowercase)


def url_host(url: ColumnOrName = "url") -> Column:
    """Extract the normalised host, from the first `://` up to `/`, `?` or `#`.

    Return an empty string if the URL is null or has no `://`.
    """
    return normalise_host(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def url_path(url: ColumnOrName = "url") -> Column:
    """Extract the path, from the end of the host up to `?` or `#`.

    Return an empty string if the URL is null or has no `://`.
    """
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)
