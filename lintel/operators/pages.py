"""Parse the structure, pagination and listing cards of saved result pages.

The parsing functions take a DataFrame with an ``html`` column and preserve its other columns.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from lintel.operators.markup import extract
from lintel.operators.selectors import (
    DEFAULT_SITE,
    Find,
    OwnValue,
    SiteSelectors,
    by_test_id,
)


def find_elements(pages: DataFrame, tag: str, test_ids: Sequence[str]) -> DataFrame:
    """Return one row per page and test id, with a ``found`` flag and the element's text."""
    fields = {
        f"_text_{i}": Find(by_test_id(tag, test_id))
        for i, test_id in enumerate(test_ids)
    }
    elements = [
        struct(
            lit(test_id).alias("test_id"),
            col(name).isNotNull().alias("found"),
            col(name).alias("element_text"),
        )
        for name, test_id in zip(fields, test_ids)
    ]
    return extract(pages, fields).select("*", inline(array(*elements))).drop(*fields)


def count_page_links(pages: DataFrame, site: SiteSelectors = DEFAULT_SITE) -> DataFrame:
    """Add ``n_links``, the number of page-number items in the pager; null without a pager."""
    pager = Find(site.pager, fields={"links": Find(site.page_link, every=True)})
    extracted = extract(pages, {"_pager": pager})
    return extracted.withColumn("n_links", array_size("_pager.links")).drop("_pager")


def check_pages(pages: DataFrame, site: SiteSelectors = DEFAULT_SITE) -> DataFrame:
    """Add ``has_next`` and ``error`` as :func:`parse_pages` does, without parsing card contents."""
    return _parse(pages, site, {"id": OwnValue("id")}).drop("cards")


def parse_pages(pages: DataFrame, site: SiteSelectors = DEFAULT_SITE) -> DataFrame:
    """Add ``has_next``, ``error`` and ``cards``, an array of each card's raw text fields.

    ``error`` identifies the first missing element: ``no_container``, ``no_pager`` or
    ``no_next_link``. Without an error, ``has_next`` is true if the next link has a non-empty href.
    """
    return _parse(pages, site, site.card_fields())


def extract_cards(pages: DataFrame, site: SiteSelectors = DEFAULT_SITE) -> DataFrame:
    """Return one row per card in the listings container, with 0-based ``card_pos`` and raw text."""
    return explode_cards(parse_pages(pages, site).drop("has_next", "error"))


def explode_cards(parsed_pages: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``cards`` into rows. With ``keep_empty``, a page without cards yields a null card."""
    explode = posexplode_outer if keep_empty else posexplode
    cards = parsed_pages.select("*", explode("cards").alias("card_pos", "_card"))
    return cards.select("*", "_card.*").drop("cards", "_card")


def _parse(
    pages: DataFrame, site: SiteSelectors, card_fields: Mapping[str, Find | OwnValue]
) -> DataFrame:
    cards = Find(site.card, every=True, fields=card_fields)
    link = Find(site.next_link, fields={"href": OwnValue("href")})
    page_fields = {
        "_container": Find(site.container, fields={"cards": cards}),
        "_pager": Find(
            site.pager, fields={"box": Find(site.next_box, fields={"link": link})}
        ),
    }
    error = (
        when(col("_container").isNull(), "no_container")
        .when(col("_pager").isNull(), "no_pager")
        .when(col("_pager.box.link").isNull(), "no_next_link")
    )
    has_href = coalesce("_pager.box.link.href", lit("")) != ""
    return (
        extract(pages, page_fields)
        .withColumns(
            {
                "has_next": when(error.isNull(), has_href),
                "error": error,
                "cards": col("_container.cards"),
            }
        )
        .drop(*page_fields)
    )
