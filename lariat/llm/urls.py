"""Column expressions that extract a URL's host and path. Both are empty if the URL is null or has no `://`."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from lariat.llm.texts import text_or_empty

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def url_host(url: str | Column) -> Column:
    """Extract the host: the text after the first `://` up to `/`, `?`, `#` or the end, with A-Z lowercased."""
    host = F.regexp_extract(text_or_empty(url), _HOST_AND_PATH, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: str | Column) -> Column:
    """Extract the path: the text after the host up to `?`, `#` or the end."""
    return F.regexp_extract(text_or_empty(url), _HOST_AND_PATH, 2)
