"""Normalize chat records with different layouts into canonical turns.

A record's schema fingerprint is a hash of its nested field paths, such as ``messages.role``. It
selects one of the declared layouts, which defines how to extract the turns. Paths that no layout
uses are excluded from the hash, so extra fields are ignored. Only DataFrame expressions are used.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.columns import unique_column_name

_TURNS_SCHEMA = "array<struct<role: string, text: string>>"


def _get_variant_field(record: Column, path: str, data_type: str = "string") -> Column:
    return F.try_variant_get(record, f"$.{path}", data_type)


def _turn_struct(role: Column, text: Column) -> Column:
    empty = F.lit("")
    return F.struct(
        F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text")
    )


@dataclass(frozen=True)
class FixedRoleTurn:
    """A single turn with a fixed role, whose text joins the values at ``paths`` by blank lines."""

    role: str
    paths: tuple[str, ...]

    def turns(self, record: Column) -> Column:
        """Return the turn as a single-element array."""
        texts = (
            F.nullif(_get_variant_field(record, path), F.lit("")) for path in self.paths
        )
        return F.array(_turn_struct(F.lit(self.role), F.concat_ws("\n\n", *texts)))


@dataclass(frozen=True)
class MessageTurns:
    """Turns with a role field, read from the elements of ``array`` or, if unset, the record."""

    role: str
    text: str
    array: str | None = None
    aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        """The paths of the role and text fields, relative to the record root."""
        return tuple(
            ".".join(filter(None, [self.array, name]))
            for name in (self.role, self.text)
        )

    def turns(self, record: Column) -> Column:
        """Return the turns, with their roles mapped through ``aliases``."""

        def parse_turn(message: Column) -> Column:
            role = raw_role = _get_variant_field(message, self.role)
            for alias, canonical_role in self.aliases.items():
                role = F.when(raw_role == alias, canonical_role).otherwise(role)
            return _turn_struct(role, _get_variant_field(message, self.text))

        if not self.array:
            return F.array(parse_turn(record))
        turns = F.transform(
            _get_variant_field(record, self.array, "array<variant>"), parse_turn
        )
        return F.coalesce(turns, F.array().cast(_TURNS_SCHEMA))


@dataclass(frozen=True)
class ChatLayout:
    """The ordered parts of a chat record. ``position`` is the path of its turn index, if any."""

    name: str
    parts: tuple[FixedRoleTurn | MessageTurns, ...]
    position: str | None = None

    @property
    def paths(self) -> list[str]:
        """The sorted field paths that identify the layout."""
        paths = {path for part in self.parts for path in part.paths} | {self.position}
        return sorted(paths - {None})


def _make_single_exchange_layout(
    name: str, prompt_paths: tuple[str, ...], response_path: str
) -> ChatLayout:
    return ChatLayout(
        name,
        (
            FixedRoleTurn("user", prompt_paths),
            FixedRoleTurn("assistant", (response_path,)),
        ),
    )


_LAYOUTS_WITHOUT_SYSTEM = (
    _make_single_exchange_layout("prompt_response", ("prompt",), "response"),
    _make_single_exchange_layout("prompt_completion", ("prompt",), "completion"),
    _make_single_exchange_layout("question_answer", ("question",), "answer"),
    _make_single_exchange_layout("instruction", ("instruction",), "output"),
    _make_single_exchange_layout(
        "instruction_input", ("instruction", "input"), "output"
    ),
    _make_single_exchange_layout(
        "instruction_context", ("instruction", "context"), "response"
    ),
    ChatLayout("messages", (MessageTurns("role", "content", "messages"),)),
    ChatLayout(
        "authored_messages", (MessageTurns("author.role", "content.text", "messages"),)
    ),
    ChatLayout(
        "speakers",
        (
            MessageTurns(
                "from", "value", "conversations", {"human": "user", "gpt": "assistant"}
            ),
        ),
    ),
)
LAYOUTS = (
    ChatLayout("turn_row", (MessageTurns("role", "text"),), position="turn"),
    *_LAYOUTS_WITHOUT_SYSTEM,
    *(
        ChatLayout(
            f"system_{layout.name}",
            (FixedRoleTurn("system", ("system",)), *layout.parts),
        )
        for layout in _LAYOUTS_WITHOUT_SYSTEM
    ),
)


def _leaves(value: Column, path: Column, depth: int) -> Column:
    """Return the ``path`` of every leaf (non-object) field, with ``filled`` true if it is non-null.

    Arrays add no path segment: the fields of their elements appear directly under the array's name.
    """
    leaf = F.array(
        F.struct(path.alias("path"), (~F.is_variant_null(value)).alias("filled"))
    )
    if not depth:
        return leaf

    def get_child_leaves(entry: Column) -> Column:
        elements = F.coalesce(
            entry["value"].try_cast("array<variant>"), F.array(entry["value"])
        )
        child_path = F.concat_ws(".", path, entry["key"])
        return F.flatten(
            F.transform(
                elements, lambda element: _leaves(element, child_path, depth - 1)
            )
        )

    fields = F.map_entries(value.try_cast("map<string, variant>"))
    return F.coalesce(F.flatten(F.transform(fields, get_child_leaves)), leaf)


def _schema_fingerprint(paths: Column, known_paths: list[str]) -> Column:
    return F.xxhash64(F.sort_array(F.array_intersect(F.lit(known_paths), paths)))


def with_turns(
    records: DataFrame, body: str | None = None, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns``, an array of (turn, role, text) structs.

    A record is the JSON string in the ``body`` column if given, otherwise the row itself. If its
    paths match no layout, matching falls back to its non-null fields, which handles tables that
    union several layouts. If that also fails, or the JSON is malformed, ``layout`` and ``turns``
    are null. A null role or text becomes an empty string. Turns are numbered from 0 unless the
    layout has a turn index field, whose value may be null.
    """
    known_paths = sorted({path for layout in layouts for path in layout.paths})
    if body:
        parsed = F.try_parse_json(body)
    else:
        columns = sorted(
            {path.split(".")[0] for path in known_paths} & set(records.columns)
        )
        parsed = F.to_variant_object(F.struct(*columns))
    record_col = unique_column_name(records, "_record")
    leaves_col = unique_column_name(records, "_leaves")
    depth = max(path.count(".") for path in known_paths) + 1
    df = records.withColumn(record_col, parsed)
    df = df.withColumn(
        leaves_col, _leaves(F.col(record_col), F.lit(None).cast("string"), depth)
    )

    layout_by_hash = F.map_from_arrays(
        F.array(*(F.xxhash64(F.lit(layout.paths)) for layout in layouts)),
        F.lit([layout.name for layout in layouts]),
    )
    full_hash = _schema_fingerprint(F.col(leaves_col)["path"], known_paths)
    non_null_hash = _schema_fingerprint(
        F.filter(leaves_col, lambda leaf: leaf["filled"])["path"], known_paths
    )
    fingerprint = F.when(
        F.try_element_at(layout_by_hash, full_hash).isNull(), non_null_hash
    ).otherwise(full_hash)
    df = df.withColumn("fingerprint", fingerprint)
    df = df.withColumn("layout", F.try_element_at(layout_by_hash, "fingerprint"))

    def extract_turns(layout: ChatLayout) -> Column:
        def add_turn_index(turn: Column, index: Column) -> Column:
            start_index = (
                _get_variant_field(F.col(record_col), layout.position, "bigint")
                if layout.position
                else 0
            )
            turn_index = (start_index + index).cast("bigint").alias("turn")
            return F.struct(
                turn_index, turn["role"].alias("role"), turn["text"].alias("text")
            )

        turns = F.concat(*(part.turns(F.col(record_col)) for part in layout.parts))
        return F.when(
            F.col("layout") == layout.name, F.transform(turns, add_turn_index)
        )

    return df.withColumn("turns", F.coalesce(*map(extract_turns, layouts))).drop(
        record_col, leaves_col
    )


def normalize_turns(
    records: DataFrame,
    key: str = "conv_id",
    body: str | None = None,
    layouts: Sequence[ChatLayout] = LAYOUTS,
) -> DataFrame:
    """Explode records into one row per turn, with ``key``, ``turn``, ``role`` and ``text``.

    Records with an unknown layout are dropped; use :func:`with_turns` to identify them.
    """
    turns_df = with_turns(records, body, layouts).select(key, F.inline_outer("turns"))
    # A non-outer generator would make Spark evaluate the turns a second time to filter on them.
    return turns_df.filter(F.col("role").isNotNull())
