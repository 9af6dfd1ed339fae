"""Per-row traversal of arbitrarily nested JSON."""

from eventsluice.functions.json_values import MEMBERS_TYPE, JsonValue, parse_document
from eventsluice.functions.sql import iterate_levels, let, struct


def unwrap_leaves(document: str, max_depth: str) -> str:
    """Recursively expand wrappers and return the ``(leaf, depth)`` structs in document order.

    A wrapper is an array, or a string whose content is exactly one JSON document.
    """
    parsed = let("content", "string(node.leaf)", parse_document("content"))
    parsed_array = let("found", parsed, "IF(found IS NULL, NULL, array(found))")
    contents = f"IF({JsonValue.of('node.leaf').is_string}, {parsed_array}, try_cast(node.leaf AS array<variant>))"
    children = f"transform(IF(node.depth = level, {contents}, NULL), item -> {struct(leaf='item', depth='level + 1')})"
    nodes = (
        f"flatten(transform(state.nodes, node -> coalesce({children}, array(node))))"
    )
    initial_state = struct(
        nodes=f"array({struct(leaf=document, depth='0')})", deepest="0"
    )
    step = let("next", nodes, struct(nodes="next", deepest="array_max(next.depth)"))
    return f"{iterate_levels(initial_state, step, 'state.deepest = level', max_depth)}.nodes"


def json_pointer_segment(key: str) -> str:
    """Escape a key as a JSON Pointer segment."""
    return f"concat('/', replace(replace({key}, '~', '~0'), '/', '~1'))"


def nested_values(value: str, max_depth: str) -> str:
    """Return sorted ``(path, kind, depth)`` structs for a value and all its descendants, relative to that value.

    All array indices are represented by the wildcard segment ``/~*``.
    """
    member = struct(
        path=f"concat(parent.path, {json_pointer_segment('pair.key')})",
        item="pair.value",
    )
    element = struct(path="concat(parent.path, '/~*')", item="element")
    children = (
        f"coalesce(transform(map_entries(try_cast(parent.item AS {MEMBERS_TYPE})), pair -> {member}), "
        f"transform(try_cast(parent.item AS array<variant>), element -> {element}), array())"
    )
    visited_node = struct(
        path="node.path", kind=JsonValue.of("node.item").kind, depth="level"
    )
    initial_state = struct(
        waiting=f"""array({struct(path="''", item=value)})""",
        visited="cast(array() AS array<struct<path: string, kind: string, depth: int>>)",
    )
    step = struct(
        waiting=f"flatten(transform(state.waiting, parent -> {children}))",
        visited=f"concat(state.visited, transform(state.waiting, node -> {visited_node}))",
    )
    return f"sort_array({iterate_levels(initial_state, step, 'size(state.waiting) > 0', max_depth)}.visited)"
