"""Row-key expressions for page tables.

Pages are keyed ``reversed.host:scheme/rest`` so that every page of a domain,
and of its subdomains, falls in one contiguous key range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# scheme "://" host "/" rest; the host has no slash, the rest is kept verbatim.
URL_PATTERN = r"(?s)\A([A-Za-z][A-Za-z0-9+.\-]*)://([^/]+)/(.*)\z"


def url_row_key(url: Column) -> Column:
    """``https://bbs.a.example/x?y`` becomes ``example.a.bbs:https/x?y``.

    Host labels are reversed and case is kept. A URL not of the form
    ``scheme://host/rest`` gives null.
    """
    scheme = F.regexp_extract(url, URL_PATTERN, 1)
    host = F.regexp_extract(url, URL_PATTERN, 2)
    rest = F.regexp_extract(url, URL_PATTERN, 3)
    reversed_host = F.array_join(F.reverse(F.split(host, r"\.")), ".")
    return F.when(url.rlike(URL_PATTERN), F.concat(reversed_host, F.lit(":"), scheme, F.lit("/"), rest))
