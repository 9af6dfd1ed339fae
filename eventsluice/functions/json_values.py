"""JSON values stored as variants, which, unlike typed parsing, distinguish 1, 1.0, "1", null and missing."""

from __future__ import annotations

from dataclasses import dataclass

from eventsluice.functions.sql import let, literals

JSON_KINDS = ("array", "boolean", "float", "integer", "null", "object", "string")
MEMBERS_TYPE = "map<string, variant>"

# Maps the first three letters of a variant type name to its JSON kind.
_KIND_BY_VARIANT_TYPE = {
    "STR": "string",
    "DEC": "float",
    "BIG": "integer",
    "BOO": "boolean",
    "VOI": "null",
    "DOU": "float",
    "OBJ": "object",
    "ARR": "array",
}


def parse_with_sentinel(text: str, element_type: str) -> str:
    """Parse ``[<text>, <sentinel>]`` into an array of the given element type.

    Spark's parser ignores trailing content after the first document. Wrapping it in an array prevents this: the
    sentinel, an object holding the text's hash, is the second element only if the text is exactly one document.
    """
    wrapped_json = (
        f"""concat('[', {text}, ',{{"seal":', string(xxhash64({text})), '}}]')"""
    )
    return f"try_cast(try_parse_json({wrapped_json}) AS array<{element_type}>)"


def is_single_document(parsed: str, text: str) -> str:
    """Check whether ``text`` is exactly one JSON document, given its ``parse_with_sentinel`` result."""
    return f"(to_json(try_cast(get({parsed}, 1) AS {MEMBERS_TYPE})['seal']) <=> string(xxhash64({text})))"


def parse_document(text: str) -> str:
    """Parse text as a variant; return null unless it is exactly one JSON document."""
    return let(
        "parts",
        parse_with_sentinel(text, "variant"),
        f"IF({is_single_document('parts', text)}, parts[0], NULL)",
    )


@dataclass(frozen=True)
class JsonValue:
    """SQL expressions for inspecting a variant. All evaluate to null for a missing value.

    ``stored`` is the variant type name, ``string`` is the content of a string value, and ``number`` is
    the nearest double (possibly infinite) to a numeric value. These three are fields so that a plan can
    precompute each one in its own column.
    """

    variant: str
    stored: str
    string: str
    number: str

    @classmethod
    def of(cls, variant: str, variant_type: str | None = None) -> JsonValue:
        variant_type = variant_type or f"schema_of_variant({variant})"
        return cls(
            variant,
            variant_type,
            string=f"IF({variant_type} = 'STRING', try_cast({variant} AS string), NULL)",
            number=f"IF(startswith({variant_type}, 'D') OR {variant_type} = 'BIGINT', try_cast({variant} AS double), NULL)",
        )

    @property
    def is_null(self) -> str:
        return f"({self.stored} = 'VOID')"

    @property
    def is_string(self) -> str:
        return f"({self.stored} = 'STRING')"

    @property
    def is_boolean(self) -> str:
        return f"({self.stored} = 'BOOLEAN')"

    @property
    def is_integer(self) -> str:
        return f"({self.stored} = 'BIGINT')"

    @property
    def is_float(self) -> str:
        """Whether the value is a DECIMAL or DOUBLE: a number that has a fraction or exponent, or exceeds 64 bits."""
        return f"startswith({self.stored}, 'D')"

    @property
    def is_container(self) -> str:
        """Whether the value is an ``OBJECT<...>`` or ``ARRAY<...>``."""
        return f"endswith({self.stored}, '>')"

    @property
    def kind(self) -> str:
        """The value's JSON kind, one of ``JSON_KINDS``."""
        pairs = literals(
            item for pair in _KIND_BY_VARIANT_TYPE.items() for item in pair
        )
        return f"map({pairs})[substr({self.stored}, 1, 3)]"

    @property
    def exact_text(self) -> str:
        """A string's content, or an integer or boolean as text. Null for other kinds, which have no canonical form."""
        return f"IF({self.is_integer} OR {self.is_boolean}, to_json({self.variant}), {self.string})"

    @property
    def json_text(self) -> str:
        """The value as JSON. Whole-number floats keep their ``.0``, since it is often why validation failed."""
        is_whole_float = f"endswith({self.stored}, ',0)') AND try_cast({self.variant} AS bigint) IS NOT NULL"
        return f"concat(to_json({self.variant}), IF({is_whole_float}, '.0', ''))"
