"""Build URLs for searches and their result pages."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit

DEFAULT_BASE_URL = "https://listings.example/for-sale/property"

# Filters applied to every search.
_EXCLUSION_PARAMS = "&is_retirement_home=false&is_shared_ownership=false"


def search_url(
    location: Column, minimum_beds: Column, base_url: str = DEFAULT_BASE_URL
) -> Column:
    """Build a search URL. ``location`` is already a URL path, so it is not escaped."""
    return concat(
        lit(base_url.rstrip("/") + "/"),
        location,
        lit("/?beds_min="),
        minimum_beds.cast("string"),
        lit(_EXCLUSION_PARAMS),
    )


def page_url(url: Column, page_no: Column) -> Column:
    """Append the page number parameter to a search URL."""
    return concat(url, lit("&pn="), page_no.cast("string"))
