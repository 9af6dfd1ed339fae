"""Score events that pass validation but are outliers among the events of their schema."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventsluice.catalogue import Catalogue
from eventsluice.functions.sql import first_match, literal
from eventsluice.functions.times import micros_between
from eventsluice.operators.frames import add_columns, summarize
from eventsluice.operators.pairs import accepted_pairs, unpivot_fields
from eventsluice.runtime import materialize

# Patterns that flag unusual characters in string values.
_TEXT_TRAIT_PATTERNS = {
    "padded": r"\A\s|\s\z",
    "control characters": r"\p{Cntrl}",
    "not ASCII": r"\P{ASCII}",
}


def score_events(
    deliveries: DataFrame, catalogue: Catalogue, rarity_threshold: float = 0.02
) -> DataFrame:
    """Compute an outlier ``score`` for each message under each schema that accepts it; 0 means normal.

    Every value is bucketed into a coarse trait: a number's sign and order of magnitude, a string's length
    and unusual characters, a time's offset from event time, and event time's offset from publish time. The
    model is each trait's relative frequency in its field. A trait adds one to the score for each halving below
    ``rarity_threshold``, and the rarest is reported as ``odd_field``, ``odd_trait`` and ``odd_share``.
    """
    field_values = unpivot_fields(
        accepted_pairs(deliveries, catalogue), catalogue, "message_id", "publish_time"
    )
    traits = materialize(
        field_values.selectExpr(
            "schema_key", "message_id", "field", f"{_trait_expr()} AS trait"
        )
    )
    counts = summarize(traits, "schema_key", "field", "trait", n="count(*)")
    shares = add_columns(
        counts, share="n / sum(n) OVER (PARTITION BY schema_key, field)"
    )
    # Materializing gives the model a known size, so Spark can broadcast it instead of shuffling the traits.
    rare_traits = materialize(shares.filter(f"share < {rarity_threshold}D").drop("n"))
    # Every message has an event_timestamp row, so keeping it retains messages with no rare traits.
    traits_to_score = (
        traits.join(rare_traits, ["schema_key", "field", "trait"], "left")
        .filter("share IS NOT NULL OR field = 'event_timestamp'")
        .distinct()
    )
    scores = summarize(
        traits_to_score,
        "schema_key",
        "message_id",
        score=f"round(coalesce(sum(log2({rarity_threshold}D / share)), 0), 6)",
        rarest="min(struct(share, field, trait)) FILTER (WHERE share IS NOT NULL)",
    )
    return scores.selectExpr(
        "* EXCEPT (rarest)",
        "rarest.field AS odd_field",
        "rarest.trait AS odd_trait",
        "rarest.share AS odd_share",
    )


def _trait_expr() -> str:
    """Return SQL that buckets a value into one of a fixed set of traits, which bounds the model size per field."""
    text_flags = (
        f"IF(string_value RLIKE {literal(pattern)}, '{name}', NULL)"
        for name, pattern in _TEXT_TRAIT_PATTERNS.items()
    )
    reference_time = (
        "IF(field = 'event_timestamp', publish_time, envelope.event_timestamp)"
    )
    offset_minutes = (
        f"({micros_between(reference_time, 'timestamp_value')} DIV 60000000)"
    )
    length_label = _magnitude_label("length(string_value)", "characters")
    return first_match(
        [
            (
                "string_value IS NOT NULL",
                f"concat_ws(', ', {length_label}, {', '.join(text_flags)})",
            ),
            (
                "timestamp_value IS NOT NULL",
                _magnitude_label(offset_minutes, "minutes off"),
            ),
            (
                "date_value IS NOT NULL",
                _magnitude_label("datediff(date_value, envelope.date)", "days off"),
            ),
            (
                "field = 'event_version'",
                "concat('version ', least(integer_value, 100))",
            ),
        ],
        f"coalesce({_magnitude_label('coalesce(float_value, integer_value)', 'in size')}, string(boolean_value), 'null')",
    )


def _magnitude_label(number: str, unit: str) -> str:
    """Return SQL that labels a number by sign and order of magnitude, such as ``-1e3 minutes off``."""
    magnitude = (
        f"concat(IF({number} < 0, '-1e', '1e'), floor(log10(abs(double({number})))))"
    )
    return f"concat(IF({number} = 0, '0', {magnitude}), ' {unit}')"
