"""HTML extraction rules and the selectors for the listings site."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType


@dataclass(frozen=True)
class Selector:
    """Matches elements by tag and, if given, by ``data-testid`` and by any one of ``classes``.

    A single class name matches any element that has that class. A space-separated list of
    class names must equal the element's full class list, in order.
    """

    tag: str
    classes: tuple[str, ...] = ()
    test_id: str | None = None

    def accepts(self, attributes: Mapping[str, str]) -> bool:
        """Return whether an element's attributes match, assuming its tag already does."""
        if self.test_id is not None and attributes.get("data-testid") != self.test_id:
            return False
        class_list = attributes.get("class", "").split()
        return not self.classes or any(
            css_class in class_list or css_class.split() == class_list
            for css_class in self.classes
        )

    def or_class(self, css_class: str) -> "Selector":
        """Return a copy of this selector that also accepts ``css_class``."""
        return replace(self, classes=(*self.classes, css_class))


def by_class(tag: str, css_class: str) -> Selector:
    """Build a selector that matches by tag and CSS class."""
    return Selector(tag, classes=(css_class,))


def by_test_id(tag: str, test_id: str) -> Selector:
    """Build a selector that matches by tag and ``data-testid``."""
    return Selector(tag, test_id=test_id)


@dataclass(frozen=True)
class Find:
    """Extraction rule for the first match or, with ``every``, all matches in document order.

    Extracts an ``attribute``, a struct of the ``fields`` nested inside the element, or by default
    its text. If nothing matches, the result is null, or an empty array with ``every``.
    ``having`` restricts matches to elements that have the given attribute.
    A fallback rule lists earlier fields in ``unless`` and is left null if all of them are found.
    """

    selector: Selector
    every: bool = False
    attribute: str | None = None
    fields: Mapping[str, "Find | Own"] = field(default_factory=dict)
    having: str | None = None
    unless: tuple[str, ...] = ()

    @property
    def data_type(self) -> DataType:
        value_type = struct_type(self.fields) if self.fields else StringType()
        return ArrayType(value_type) if self.every else value_type


@dataclass(frozen=True)
class OwnValue:
    """Extraction rule for an attribute of the enclosing element itself, or by default its text."""

    attribute: str | None = None

    @property
    def data_type(self) -> DataType:
        return StringType()


def struct_type(fields: Mapping[str, Find | OwnValue]) -> StructType:
    """Return the Spark schema of the extracted fields."""
    return StructType(
        [StructField(name, rule.data_type) for name, rule in fields.items()]
    )


CARD_TEXTS = ("listing_title", "description", "address", "date_text", "price_text")
CARD_LISTS = ("tags", "chips")
CARD_FIELDS = ("id", *CARD_TEXTS, *CARD_LISTS)


@dataclass(frozen=True)
class SiteSelectors:
    """Selectors for the elements of a result page.

    The defaults are the tags, test ids and class names of the listings site. Its class names
    are generated and change over time, so every job that parses pages takes this as a parameter.
    """

    container: Selector = by_test_id("div", "regular-listings")
    pager: Selector = by_test_id("div", "pagination")
    page_link: Selector = by_class("li", "_14xj7k74")
    next_box: Selector = by_class("div", "_14xj7k72")
    next_link: Selector = by_class("a", "qimhss0 qimhss3 qimhss9 _194zg6t8")
    card: Selector = by_class("div", "dkr2t82")
    listing_title: Selector = by_test_id("h2", "listing-title")
    description: Selector = by_class("p", "m6hnz63 _194zg6t9")
    address: Selector = by_class("address", "m6hnz62 _194zg6t9")
    date_text: Selector = by_class("li", "jlg7241")
    price_text: Selector = by_test_id("p", "listing-price")
    tags: Selector = by_class("div", "jc64990 jc64994 _194zg6tb")
    chips: Selector = by_class("li", "_1wickv1")

    def card_fields(self) -> dict[str, Find | OwnValue]:
        """Return the extraction rules for a card's id and raw text fields."""
        text_fields = {name: Find(getattr(self, name)) for name in CARD_TEXTS}
        list_fields = {
            name: Find(getattr(self, name), every=True) for name in CARD_LISTS
        }
        return {"id": OwnValue("id"), **text_fields, **list_fields}

    def to_json(self) -> str:
        """Serialize the selectors to JSON for review, editing and version control."""
        return json.dumps(asdict(self), indent=2)

    @classmethod
    def from_json(cls, text: str) -> "SiteSelectors":
        """Deserialize the output of :meth:`to_json`. Omitted selectors keep their defaults."""
        selectors = {
            name: Selector(
                spec["tag"], tuple(spec.get("classes", ())), spec.get("test_id")
            )
            for name, spec in json.loads(text).items()
        }
        return cls(**selectors)


DEFAULT_SITE = SiteSelectors()
