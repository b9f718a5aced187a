"""Normalise chat records of different layouts into canonical turns, using only built-in Spark functions.

The nested field paths of each record are hashed into a schema fingerprint, which selects the matching layout.
One table can therefore mix message lists, prompt pairs and instruction records, and adding a layout only requires a
declaration. Canonical turns are an array of ``role`` and ``text`` structs in which neither field is ever null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    flatten,
    get,
    isnull,
    length,
    lit,
    map_entries,
    nullif,
    sort_array,
    struct,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NullType,
    StructType,
    VariantType,
)

from ledgerloom.llm.corpus import Rows

TURNS_TYPE = "array<struct<role: string, text: string>>"

# Spark's JSON parser rejects longer strings. Typed records have no such limit.
MAX_JSON_CHARS = 20_000_000


def turn(role: Column, text: Column) -> Column:
    """Build a canonical turn struct, replacing a null role or text with an empty string."""
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


@dataclass(frozen=True)
class RecordValue:
    """A record or one of its nested values. Typed values are accessed directly, and parsed JSON as a variant."""

    column: Column
    kind: DataType

    def at(self, path: str) -> RecordValue:
        """Return the value at a dotted path, or null if it is missing."""
        name, _, rest = path.partition(".")
        match self.kind:
            case VariantType():
                return RecordValue(
                    try_variant_get(self.column, f"$.{path}", "variant"), self.kind
                )
            case StructType() if name in self.kind.names:
                child = RecordValue(self.column[name], self.kind[name].dataType)
            case MapType():
                child = RecordValue(
                    try_element_at(self.column, lit(name)), self.kind.valueType
                )
            case _:
                return RecordValue(lit(None), NullType())
        return child.at(rest) if rest else child

    def each(self, func: Callable[[RecordValue], Column]) -> Column:
        """Apply ``func`` to each array element. Return null if this value is not an array."""
        match self.kind:
            case VariantType():
                elements, element_type = (
                    try_variant_get(self.column, "$", "array<variant>"),
                    self.kind,
                )
            case ArrayType():
                elements, element_type = self.column, self.kind.elementType
            case _:
                elements, element_type = lit(None).cast("array<void>"), NullType()
        return transform(
            elements, lambda element: func(RecordValue(element, element_type))
        )

    def text(self, path: str) -> Column:
        """Return the text at a path, concatenating across array elements."""
        head, array_marker, rest = path.partition("[].")
        if array_marker:
            return array_join(
                self.at(head).each(lambda element: element.text(rest)), ""
            )
        return self.at(path).column.try_cast("string")

    def paths(self, depth: int, prefix: str = "") -> Column:
        """Return leaf paths such as ``.messages[].role``, from the schema for structs and from the data otherwise."""
        match self.kind:
            case VariantType():
                return _variant_paths(self.column, depth, prefix)
            case StructType():
                field_paths = [
                    self.at(name).paths(depth, f"{prefix}.{name}")
                    for name in self.kind.names
                ]
                return concat(array(), *field_paths)
            case MapType():
                value_type = self.kind.valueType
                data_paths = transform(
                    map_entries(self.column),
                    lambda entry: transform(
                        RecordValue(entry["value"], value_type).paths(depth),
                        lambda rest: concat(
                            lit(f"{prefix}."), entry["key"].cast("string"), rest
                        ),
                    ),
                )
                return coalesce(flatten(data_paths), array())
            case ArrayType():
                null_element = RecordValue(
                    lit(None).cast(self.kind.elementType), self.kind.elementType
                )
                data_paths = flatten(
                    self.each(lambda element: element.paths(depth, f"{prefix}[]"))
                )
                return array_union(
                    null_element.paths(depth, f"{prefix}[]"),
                    coalesce(data_paths, array()),
                )
        return array(lit(prefix))


@dataclass(frozen=True)
class SingleTurn:
    """One turn for ``role``: the text at ``path``, followed by a blank line and the text at ``addendum``, if any.

    An ``optional`` turn may be missing from a record, and is omitted when its text is null.
    """

    role: str
    path: str
    addendum: str | None = None
    optional: bool = False

    def paths(self) -> dict[str, bool]:
        """Map each source field path to whether it is required."""
        return {self.path: not self.optional} | (
            {self.addendum: False} if self.addendum else {}
        )

    def turns(self, record: RecordValue) -> Column:
        text = record.text(self.path)
        extra_texts = (
            [nullif(record.text(self.addendum), lit(""))] if self.addendum else []
        )
        turn_array = array(turn(lit(self.role), concat_ws("\n\n", text, *extra_texts)))
        return (
            F.slice(turn_array, 1, text.isNotNull().cast("int"))
            if self.optional
            else turn_array
        )


@dataclass(frozen=True)
class TurnList:
    """One turn per element of the array at ``path``. ``roles`` renames speakers; unmapped names are unchanged."""

    path: str
    role_path: str
    text_path: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> dict[str, bool]:
        """Map each source field path to whether it is required."""
        return {
            f"{self.path}[].{self.role_path}": True,
            f"{self.path}[].{self.text_path}": True,
        }

    def turns(self, record: RecordValue) -> Column:
        role_map = create_map(
            *[lit(name) for pair in self.roles.items() for name in pair]
        ).cast("map<string, string>")

        def to_turn(message: RecordValue) -> Column:
            speaker = message.text(self.role_path)
            return turn(
                coalesce(try_element_at(role_map, speaker), speaker),
                message.text(self.text_path),
            )

        return record.at(self.path).each(to_turn)


Layouts = Mapping[str, Sequence[SingleTurn | TurnList]]

_SYSTEM_TURN = SingleTurn("system", "system", optional=True)
LAYOUTS: Layouts = {
    "messages": (_SYSTEM_TURN, TurnList("messages", "role", "content")),
    "message_parts": (_SYSTEM_TURN, TurnList("messages", "role", "content[].text")),
    "speakers": (
        _SYSTEM_TURN,
        TurnList(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ),
    "instruction": (
        _SYSTEM_TURN,
        SingleTurn("user", "instruction", addendum="input"),
        SingleTurn("assistant", "output"),
    ),
    "prompt_completion": (
        _SYSTEM_TURN,
        SingleTurn("user", "prompt"),
        SingleTurn("assistant", "completion"),
    ),
    "prompt_response": (
        _SYSTEM_TURN,
        SingleTurn("user", "prompt"),
        SingleTurn("assistant", "response"),
    ),
    "question_answer": (
        _SYSTEM_TURN,
        SingleTurn("user", "question", addendum="context"),
        SingleTurn("assistant", "answer"),
    ),
}


def with_turns(
    df: DataFrame, column: str = "record", layouts: Layouts = LAYOUTS
) -> DataFrame:
    """Add ``schema_fingerprint``, ``layout``, ``turns`` and ``problem`` for the JSON or typed record in ``column``.

    Fields not used by any layout are ignored. A struct may contain the fields of several layouts: its null fields are
    treated as absent if that produces a match. Unmatched records are kept with null turns and a ``problem`` of
    ``missing``, ``not_json``, ``too_long_for_json`` or ``unknown_layout``. Typed records have no text length limit.
    Duplicate rows are preserved, as are other columns unless an output column has the same name.
    """
    rows = Rows(df)
    input_df = rows.frame.select(rows[column])
    is_json = input_df.dtypes[0][1] in ("string", "void")
    parsed = try_parse_json(rows[column].cast("string")) if is_json else rows[column]
    record = RecordValue(
        col("record"), VariantType() if is_json else input_df.schema[0].dataType
    )
    fingerprints = {
        name: [_hash_paths(lit(paths)) for paths in _path_sets(specs)]
        for name, specs in layouts.items()
    }

    layout = turns = when(lit(False), None)
    for name, specs in layouts.items():
        layout = layout.when(col("fingerprint").isin(fingerprints[name]), name)
        turn_arrays = [coalesce(spec.turns(record), array()) for spec in specs]
        turns = turns.when(col("layout") == name, concat(*turn_arrays))
    matches = array_intersect(
        "fingerprints",
        array(*[value for values in fingerprints.values() for value in values]),
    )
    classified_df = (
        rows.frame.withColumn("record", parsed)
        .withColumn(
            "fingerprints",
            when(record.column.isNotNull(), _record_fingerprints(record, layouts)),
        )
        .withColumn("fingerprint", coalesce(get(matches, 0), get("fingerprints", 0)))
        .withColumn("layout", layout)
    )
    problem = when(rows[column].isNull(), "missing")
    if is_json:
        too_long = length(rows[column].cast("string")) > MAX_JSON_CHARS
        problem = problem.when(
            record.column.isNull(),
            when(too_long, "too_long_for_json").otherwise("not_json"),
        )
    return rows.restore(
        classified_df,
        schema_fingerprint=col("fingerprint"),
        layout=col("layout"),
        turns=turns.cast(TURNS_TYPE),
        problem=problem.when(isnull("layout"), "unknown_layout"),
    )


def collect_turns(df: DataFrame) -> DataFrame:
    """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ``conv_id`` and canonical ``turns``.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows become duplicate turns, and
    rows with a null id form one conversation. Each conversation must fit in a single row.
    """
    rows = Rows(df)
    turn_struct = turn(rows["role"].cast("string"), rows["text"].cast("string")).alias(
        "said"
    )
    sorted_turns = sort_array(
        collect_list(struct(rows["turn"].isNull(), rows["turn"], turn_struct))
    )
    return rows.frame.groupBy(rows["conv_id"].alias("conv_id")).agg(
        sorted_turns["said"].alias("turns")
    )


def _record_fingerprints(record: RecordValue, layouts: Layouts) -> Column:
    """Return candidate fingerprints of a record's known paths. For a struct, the first covers only non-null fields."""
    known_paths = sorted(
        {
            f".{path}"
            for specs in layouts.values()
            for spec in specs
            for path in spec.paths()
        }
    )
    depth = max(path.count(".") + path.count("[]") for path in known_paths)
    candidates = [record.paths(depth)]
    if isinstance(record.kind, StructType):
        fields = {name: record.at(name) for name in record.kind.names}
        non_null_paths = [
            when(value.column.isNotNull(), value.paths(depth, f".{name}"))
            for name, value in fields.items()
        ]
        candidates.insert(0, flatten(array_compact(array(array(), *non_null_paths))))
    return array(
        *[_hash_paths(array_intersect(paths, lit(known_paths))) for paths in candidates]
    )


def _hash_paths(paths: Column) -> Column:
    return xxhash64(array_join(array_sort(paths), "\n"))


def _path_sets(specs: Sequence[SingleTurn | TurnList]) -> list[list[str]]:
    """List the valid path sets of a layout: all required paths plus any subset of the optional ones."""
    paths = {
        path: required for spec in specs for path, required in spec.paths().items()
    }
    optional = [path for path, required in paths.items() if not required]
    omitted_subsets = [
        subset
        for size in range(len(optional) + 1)
        for subset in combinations(optional, size)
    ]
    return [
        [f".{path}" for path in paths if path not in subset]
        for subset in omitted_subsets
    ]


def _variant_paths(variant: Column, depth: int, prefix: str) -> Column:
    """Return the leaf paths of a variant, traversing up to ``depth`` levels."""

    def make_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def expand_node(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        fields = map_entries(try_variant_get(value, "$", "map<string, variant>"))
        elements = try_variant_get(value, "$", "array<variant>")
        return coalesce(
            transform(
                fields,
                lambda entry: make_node(
                    concat(path, lit("."), entry["key"]), entry["value"]
                ),
            ),
            transform(
                elements, lambda element: make_node(concat(path, lit("[]")), element)
            ),
            array(parent),
        )

    nodes = array(make_node(lit(prefix), variant))
    for _ in range(depth):
        nodes = flatten(transform(nodes, expand_node))
    return transform(nodes, lambda leaf: leaf["path"])
