"""Fixed-size, mergeable sketches for approximate aggregation."""

# A sketch of 2**14 registers takes at most 16 KB and has a standard error of 0.8%.
_REGISTER_BITS = 14


def distinct_sketch(text: str) -> str:
    """Aggregate non-null strings into a HyperLogLog sketch, for ``hll_union_agg`` and ``hll_sketch_estimate``."""
    # Prefix every value because the sketch ignores empty strings.
    return f"hll_sketch_agg(concat('=', {text}), {_REGISTER_BITS})"
