"""Classification of marketing traffic as paid or organic."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from termwise.functions.columns import ColumnOrName, column

# Keywords that mark a visit as paid, matched as substrings of its medium, source or campaign tag.
PAID_MEDIUM_KEYWORDS = ("cpc", "ppc", "paid", "display", "affiliate")
PAID_SOURCE_KEYWORDS = (
    "google_ads",
    "facebook",
    "instagram",
    "linkedin",
    "tiktok",
    "bing",
)
PAID_CAMPAIGN_KEYWORDS = ("brand", "retarget", "acq", "prospecting")
# Keywords that mark a campaign in the spend feed as paid acquisition.
PAID_SPEND_KEYWORDS = ("paid", "brand", "retarget", "acq", "prospecting")


def is_paid_traffic(
    source: ColumnOrName, medium: ColumnOrName, campaign: ColumnOrName
) -> Column:
    """Return whether a visit's tags indicate paid marketing. Case-insensitive and never null."""
    return (
        _contains_any(medium, PAID_MEDIUM_KEYWORDS)
        | _contains_any(source, PAID_SOURCE_KEYWORDS)
        | _contains_any(campaign, PAID_CAMPAIGN_KEYWORDS)
    )


def is_paid_campaign(campaign: ColumnOrName) -> Column:
    """Return whether a campaign's spend counts as paid acquisition. Case-insensitive and never null."""
    return _contains_any(campaign, PAID_SPEND_KEYWORDS)


def channel_group(is_paid: ColumnOrName) -> Column:
    """Return 'paid' for a paid touch and 'organic' otherwise, including when there is no touch."""
    return F.when(column(is_paid), "paid").otherwise("organic")


def _contains_any(text: ColumnOrName, keywords: Iterable[str]) -> Column:
    lowercase_text = F.lower(F.coalesce(text, F.lit("")))
    return reduce(
        or_, (F.contains(lowercase_text, F.lit(keyword)) for keyword in keywords)
    )
