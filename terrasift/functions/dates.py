"""Version dates as written by portals and web servers, normalised without zone shifts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from terrasift.functions.text import strip_ws

_ISO_DATE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
# The 'd Mon yyyy' part of an HTTP date such as 'Tue, 05 Mar 2024 10:00:00 GMT'.
_HTTP_DATE = r"([0-9]{1,2} [A-Za-z]{3} [0-9]{4})"


def midnight_utc(value: Column, as_of: str = "2027-01-01") -> Column:
    """`yyyy-mm-ddT00:00:00Z` from an ISO timestamp or an HTTP date, the date taken as written.

    Blank gives null; text with no readable date gives `as_of` at midnight.
    """
    v = strip_ws(value)
    iso = F.try_to_date(F.regexp_extract(v, _ISO_DATE, 1), "yyyy-MM-dd")
    http = F.try_to_date(F.initcap(F.regexp_extract(v, _HTTP_DATE, 1)), "d MMM yyyy")
    d = F.coalesce(iso, http, F.to_date(F.lit(as_of)))
    return F.when(F.coalesce(v, F.lit("")) == "", F.lit(None).cast("string")).otherwise(
        F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit("T00:00:00Z")))
