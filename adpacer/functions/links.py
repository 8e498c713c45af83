"""Link ids hidden in recommendation names, and deep links built from them.

A recommendation's resource name ends in a URL-safe base64 token that
usually encodes ``<account>-<digits>``; the digits are the id the
platform's web pages expect.  Decoding is done with native expressions, so
the whole recommendations table is processed inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpacer.functions.columns import col_

# Characters of the URL-safe base64 alphabet (padding excluded).
_NOT_URLSAFE = r"[^A-Za-z0-9_-]"
# A run of digits long enough to be an id; longer runs split every 15 digits.
_ID_RUN = r"[0-9]{5,15}"


def decode_token_text(token: Column) -> Column:
    """The token's bytes as Latin-1 text, or NULL when it does not decode."""
    cleaned = F.regexp_replace(token, _NOT_URLSAFE, "")
    standard = F.translate(cleaned, "-_", "+/")
    padded = F.concat(standard, F.repeat(F.lit("="), F.pmod(-F.length(standard), F.lit(4))))
    raw = F.try_to_binary(padded, F.lit("base64"))
    return F.when(F.length(cleaned) > 0, F.decode(raw, "ISO-8859-1"))


def link_id(resource_name: Column | str, account_id: Column | str) -> Column:
    """First 5-15 digit run of the decoded token that is not the account id.

    Falls back to the account id when the token is empty, undecodable or
    holds no other digit run.
    """
    name, account = col_(resource_name), col_(account_id)
    text = decode_token_text(F.substring_index(name, "/", -1))
    runs = F.regexp_extract_all(text, F.lit(_ID_RUN), 0)
    plain = F.regexp_replace(account, "-", "")
    other = F.get(F.filter(runs, lambda m: ~m.eqNullSafe(plain)), 0)
    return F.coalesce(other, account)


def details_url(base_url: str, link: Column | str) -> Column:
    """Recommendation page link; NULL when any part is NULL."""
    return F.concat(F.lit(base_url), F.lit("/recommendations?ocid="), col_(link), F.lit("&opp=100"))


def campaign_url(base_url: str, campaign_id: Column | str, link: Column | str) -> Column:
    """Campaign overview link; NULL when any part is NULL."""
    return F.concat(F.lit(base_url), F.lit("/overview?campaignId="), col_(campaign_id).cast("string"),
                    F.lit("&ocid="), col_(link))
