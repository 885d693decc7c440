"""Detect renamed CSS classes on the site and infer the new names from crawled pages."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    arrays_overlap,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    get,
    inline,
    lag,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from lintel.functions.text import normalize_whitespace
from lintel.operators.lookup import lookup
from lintel.operators.markup import extract
from lintel.operators.pages import explode_cards
from lintel.operators.selectors import (
    CARD_FIELDS,
    CARD_LISTS,
    DEFAULT_SITE,
    Find,
    OwnValue,
    Selector,
    SiteSelectors,
)
from lintel.sources.scratch import materialize

_CARD_KEY_COLUMNS = ("fetch_id", "card_pos", "id")
# Set well above 0.5 to reject a box class shared by the first-page and next-page links.
_MIN_PAGER_AGREEMENT = 0.7


def selector_drift(cards: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Return each field's fill rate by crawl date, flagging drops larger than ``tolerance``."""

    def build_field_stats(field: str) -> Column:
        is_present = size(field) > 0 if field in CARD_LISTS else col(field).isNotNull()
        return struct(
            lit(field).alias("field"),
            count("*").alias("n_cards"),
            count_if(is_present).alias("n_found"),
        )

    field_window = Window.partitionBy("field").orderBy("crawl_date")
    share_drop = col("previous_share") - col("found_share")
    return (
        cards.groupBy("crawl_date")
        .agg(array(*map(build_field_stats, CARD_FIELDS)).alias("fields"))
        .select("crawl_date", inline("fields"))
        .withColumn("found_share", col("n_found") / col("n_cards"))
        .withColumn("previous_share", lag("found_share").over(field_window))
        .withColumn("drifted", coalesce(share_drop > tolerance, lit(False)))
    )


def extract_page_evidence(
    pages: DataFrame, site: SiteSelectors = DEFAULT_SITE
) -> DataFrame:
    """Materialize one row of pager and card evidence per page, shared by the inference steps.

    Fields are extracted from every element with the card's tag and an id, regardless of class,
    so pages do not need to be parsed again after a renamed card class is detected.
    """
    any_card = replace(site.card, classes=())
    fields = _field_extraction_spec(_class_based_selectors(site))
    cards = Find(any_card, every=True, fields=fields, having="id")
    candidates = Find(site.container, fields={"cards": cards})
    return _read(
        pages,
        {
            **_pager_extraction_spec(site),
            **_card_extraction_spec(site),
            "candidates": candidates,
        },
    )


def _read(pages: DataFrame, extraction_spec: Mapping[str, Find]) -> DataFrame:
    return materialize(extract(pages.select("html"), extraction_spec), "clues")


def _card_extraction_spec(site: SiteSelectors) -> dict[str, Find]:
    attributes = {"id": OwnValue("id"), "css_class": OwnValue("class")}
    any_card = Selector(site.card.tag)
    container_fields = {
        "ids": Find(site.card, every=True, attribute="id"),
        "strays": Find(
            any_card, every=True, fields=attributes, having="id", unless=("ids",)
        ),
    }
    return {"card_ids": Find(site.container, fields=container_fields)}


def _pager_extraction_spec(site: SiteSelectors) -> dict[str, Find]:
    element_fields = {"css_class": OwnValue("class"), "text": OwnValue()}
    any_box = Selector(site.next_box.tag)
    any_link = Selector(site.next_link.tag)
    box_fields = {
        "box_class": OwnValue("class"),
        "links": Find(any_link, every=True, fields=element_fields),
        "inner": Find(
            any_box, every=True, fields={"texts": Find(any_link, every=True)}
        ),
    }
    pager_fields = {
        "next": Find(site.next_box, fields={"text": Find(site.next_link)}),
        "boxes": Find(any_box, every=True, fields=box_fields),
        "numbers": Find(site.page_link, every=True),
        "items": Find(Selector(site.page_link.tag), every=True, fields=element_fields),
    }
    return {"pager": Find(site.pager, fields=pager_fields)}


def _class_based_selectors(site: SiteSelectors) -> dict[str, Selector]:
    return {
        name: getattr(site, name)
        for name in CARD_FIELDS[1:]
        if getattr(site, name).classes
    }


def _field_extraction_spec(
    fields: Mapping[str, Selector],
) -> dict[str, Find | OwnValue]:
    element_fields = {"css_class": OwnValue("class"), "text": OwnValue()}

    def build_fallback_spec(tag: str) -> Find:
        names = tuple(name for name, selector in fields.items() if selector.tag == tag)
        return Find(
            Selector(tag),
            every=True,
            fields=element_fields,
            having="class",
            unless=names,
        )

    return {
        "id": OwnValue("id"),
        "card_class": OwnValue("class"),
        **{name: Find(selector, every=True) for name, selector in fields.items()},
        **{
            f"any_{selector.tag}": build_fallback_spec(selector.tag)
            for selector in fields.values()
        },
    }


def infer_card_classes(
    pages: DataFrame,
    site: SiteSelectors = DEFAULT_SITE,
    evidence: DataFrame | None = None,
) -> DataFrame:
    """Infer new CSS classes for the card element, with the same schema as :func:`infer_classes`.

    A renamed card class raises no error: the affected pages just look empty. On those pages, a
    class is accepted if most of its elements' ids match listings found on other pages.
    Pass ``evidence`` from :func:`extract_page_evidence` to avoid parsing the pages again.
    """
    card_ids = (
        _read(pages, _card_extraction_spec(site)) if evidence is None else evidence
    ).select("card_ids.*")
    known_ids = card_ids.select(
        explode("ids").alias("id"), lit(1).alias("agrees")
    ).distinct()
    candidates = _filter_with_css_class(
        card_ids.select(lit("card").alias("field"), inline("strays"))
    ).dropna()
    # New listings keep appearing, so even the correct class will have some unknown ids.
    return _select_classes_by_vote(
        lookup(candidates.distinct(), known_ids, ["id"], "left"), 2, min_confidence=0.5
    )


def infer_pager_classes(
    pages: DataFrame,
    site: SiteSelectors = DEFAULT_SITE,
    evidence: DataFrame | None = None,
) -> DataFrame:
    """Infer new CSS classes for the pager's elements, returned as ``field`` and ``css_class``.

    A renamed next link is identified by its text on pages where the selector still matches, and
    its box is the nearest enclosing element. Page links are the items with numeric text.
    Pass ``evidence`` from :func:`extract_page_evidence` to avoid parsing the pages again.
    """
    pagers = (
        _read(pages, _pager_extraction_spec(site)) if evidence is None else evidence
    ).select("pager.*")
    text = normalize_whitespace(col("text"))

    known_texts = pagers.select("next.text").select(
        text.alias("text"), lit(1).alias("agrees")
    )
    links = (
        pagers.filter(col("next.text").isNull())
        .select(inline("boxes"))
        .select("box_class", flatten("inner.texts").alias("inner"), inline("links"))
        .filter(~array_contains("inner", col("text")))
        .withColumn("text", text)
    )
    links = lookup(links, known_texts.filter("text != ''").distinct(), ["text"], "left")
    items = pagers.filter(size("numbers") == 0).select(inline("items"))
    # Other links may share the next link's class, so the box class must distinguish them.
    votes = (
        links.select(lit("next_box"), "box_class", zeroifnull("agrees"))
        .union(
            links.dropna(subset="agrees").select(
                lit("next_link"), "css_class", "agrees"
            )
        )
        .union(
            items.select(
                lit("page_link"), "css_class", text.rlike(r"^\d+$").cast("int")
            )
        )
        .toDF("field", "css_class", "agrees")
    )
    shares = (
        _filter_with_css_class(votes)
        .groupBy("field", "css_class")
        .agg(avg("agrees").alias("share"))
    )
    return shares.filter(col("share") > _MIN_PAGER_AGREEMENT).drop("share")


def extract_field_evidence(
    pages: DataFrame, site: SiteSelectors = DEFAULT_SITE
) -> DataFrame:
    """Materialize one row of evidence per card and field.

    ``texts`` holds the selector's matches. If a class-based selector matches nothing, ``strays``
    holds the class and text of each element in the card that has the same tag and any class.
    """
    fields = {name: getattr(site, name) for name in CARD_FIELDS[1:]}
    cards = Find(site.card, every=True, fields=_field_extraction_spec(fields))
    container = Find(site.container, fields={"cards": cards})
    extracted = extract(pages.select("fetch_id", "html"), {"container": container})
    extracted = explode_cards(extracted.select("fetch_id", "container.cards"))
    return materialize(
        extracted.select(*_CARD_KEY_COLUMNS, "card_class", _explode_fields(fields)),
        "evidence",
    )


def _explode_fields(fields: Mapping[str, Selector]) -> Column:
    def needs_fallback(name: str) -> Column:
        return (size(name) == 0) & lit(bool(fields[name].classes))

    field_structs = [
        struct(
            lit(name).alias("field"),
            col(name).alias("texts"),
            when(needs_fallback(name), col(f"any_{selector.tag}")).alias("strays"),
        )
        for name, selector in fields.items()
    ]
    return inline(array(*field_structs))


def infer_classes(
    evidence: DataFrame, min_listings: int = 2, min_confidence: float = 0.8
) -> DataFrame:
    """Infer the new ``css_class`` of each renamed field, with its listing count and confidence.

    Most listings are crawled many times. A class is mapped to a field if, on cards missing that
    field, its elements' text matches the field's value for the same listing on other pages.
    ``confidence`` is the share of such listings that agree, with one vote per listing.
    """
    # Joins sort much faster on a hash than on field names and ids, which share common prefixes.
    join_keys = ["_hash", "field", "id"]
    evidence = evidence.withColumn("_hash", xxhash64("field", "id"))
    known_texts = (
        evidence.select(*join_keys, explode("texts").alias("text")).dropna().distinct()
    )
    known_texts = materialize(known_texts, "known-texts")
    candidates = _filter_with_css_class(evidence.select(*join_keys, inline("strays")))
    comparable = lookup(
        candidates.distinct(), known_texts.select(*join_keys).distinct(), join_keys
    )
    votes = lookup(
        comparable,
        known_texts.withColumn("agrees", lit(1)),
        [*join_keys, "text"],
        "left",
    )
    return _select_classes_by_vote(votes, min_listings, min_confidence)


def _filter_with_css_class(elements: DataFrame) -> DataFrame:
    return elements.withColumn(
        "css_class", normalize_whitespace(col("css_class"))
    ).filter("css_class != ''")


def _select_classes_by_vote(
    votes: DataFrame, min_listings: int, min_confidence: float
) -> DataFrame:
    return (
        votes.groupBy("field", "css_class", "id")
        .agg(avg(zeroifnull("agrees")).alias("agreement"))
        .groupBy("field", "css_class")
        .agg(count("*").alias("n_listings"), avg("agreement").alias("confidence"))
        .filter(
            (col("n_listings") >= min_listings) & (col("confidence") >= min_confidence)
        )
    )


def recover_fields(evidence: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the ``texts`` recovered by the inferred classes, one row per card and missing field."""
    candidates = evidence.select(
        *_CARD_KEY_COLUMNS, "field", posexplode("strays")
    ).select(
        *_CARD_KEY_COLUMNS,
        "field",
        "pos",
        normalize_whitespace(col("col.css_class")).alias("css_class"),
        "col.text",
    )
    match_struct = struct("pos", "css_class", "confidence", "text")
    cards = (
        lookup(candidates, classes, ["field", "css_class"])
        .groupBy(*_CARD_KEY_COLUMNS, "field")
        .agg(sort_array(collect_list(match_struct)).alias("found"))
    )
    first_match = get("found", 0)
    return cards.select(
        *_CARD_KEY_COLUMNS,
        "field",
        first_match["css_class"].alias("css_class"),
        first_match["confidence"].alias("confidence"),
        _select_field_texts(col("found.text")),
    )


def recover_missing(pages: DataFrame, site: SiteSelectors = DEFAULT_SITE) -> DataFrame:
    """Recover all fields the site's selectors miss, with the same schema as :func:`recover_fields`.

    When the card class is renamed, fields with unchanged classes are missed too. These are
    reported under the card's new class.
    """
    card_classes = materialize(infer_card_classes(pages, site), "classes")
    evidence = extract_field_evidence(pages, repair_selectors(card_classes, site))
    css_class = normalize_whitespace(col("card_class"))
    renamed_card_fields = evidence.filter(
        ~_has_card_class(site) & (size("texts") > 0)
    ).select(
        *_CARD_KEY_COLUMNS,
        "field",
        css_class.alias("css_class"),
        card_classes.agg(F.min("confidence")).scalar().alias("confidence"),
        _select_field_texts(col("texts")),
    )
    renamed_fields = recover_fields(evidence, infer_classes(evidence))
    return renamed_fields.unionByName(renamed_card_fields.dropna(subset="confidence"))


def _has_card_class(site: SiteSelectors) -> Column:
    css_class = normalize_whitespace(col("card_class"))
    class_names = array_append(split(css_class, " "), css_class)
    expected = lit([" ".join(name.split()) for name in site.card.classes]).cast(
        "array<string>"
    )
    return array_contains(expected, col("card_class")) | arrays_overlap(
        class_names, expected
    )


def _select_field_texts(texts: Column) -> Column:
    first = F.slice(texts, 1, 1)
    return when(col("field").isin(*CARD_LISTS), texts).otherwise(first).alias("texts")


def repair_selectors(
    classes: DataFrame, site: SiteSelectors = DEFAULT_SITE
) -> SiteSelectors:
    """Return the selectors extended with the inferred classes, ready for ingestion."""
    for field, css_class in sorted(classes.select("field", "css_class").collect()):
        if not (selector := getattr(site, field)).accepts({"class": css_class}):
            site = replace(site, **{field: selector.or_class(css_class)})
    return site


def infer_site_selectors(
    pages: DataFrame, site: SiteSelectors = DEFAULT_SITE
) -> SiteSelectors:
    """Infer selectors that match pages from before and after a CSS class rename.

    The pages are parsed once and reused for pager, card and field inference.
    """
    evidence = extract_page_evidence(pages, site)
    fields = _class_based_selectors(site)
    site = repair_selectors(infer_pager_classes(pages, site, evidence), site)
    site = repair_selectors(infer_card_classes(pages, site, evidence), site)
    if not fields:
        return site
    cards = explode_cards(evidence.select("candidates.cards"))
    cards = cards.filter(_has_card_class(site)) if site.card.classes else cards
    return repair_selectors(
        infer_classes(cards.select("id", _explode_fields(fields))), site
    )
