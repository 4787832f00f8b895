"""Chat records of many layouts, formatted as one training text with a loss mask.

Collections of dialogues come as lists of messages, as instructions with an
output, or as prompts with a response.  The nested field paths that hold a value
in a record, hashed, are its fingerprint, and the fingerprint selects the layout
that says how to read the record as turns.  Fields that no layout names do not
count, so ids and metadata never hide a layout.

The template puts a mark before and after each turn.  Where a text itself holds
such a mark, a backslash keeps the two apart, and reading takes it out again.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from sightline.llm.common import let


class Turn(NamedTuple):
    """One turn whose text is the given fields, joined by an empty line; none if all are NULL."""
    role: str
    fields: tuple[str, ...]


class Messages(NamedTuple):
    """A turn for every element of a list; ``roles`` renames what the layout calls its roles."""
    items: str
    role: str
    text: str
    roles: tuple[tuple[str, str], ...] = ()


class Layout(NamedTuple):
    name: str
    needs: tuple[str, ...]              # fields without which a record has another layout
    turns: tuple[Turn, ...] | Messages

    def paths(self) -> list[str]:
        if isinstance(self.turns, Messages):
            items = self.turns.items
            return [items, f"{items}[].{self.turns.role}", f"{items}[].{self.turns.text}"]
        return [field for turn in self.turns for field in turn.fields]


LAYOUTS = (
    Layout("messages", ("messages",), Messages("messages", "role", "content")),
    Layout("conversations", ("conversations",), Messages(
        "conversations", "from", "value", (("human", "user"), ("gpt", "assistant")))),
    Layout("instruction", ("instruction",), (
        Turn("system", ("system",)), Turn("user", ("instruction", "input")), Turn("assistant", ("output",)))),
    Layout("prompt", ("prompt",), (
        Turn("system", ("system",)), Turn("user", ("prompt",)), Turn("assistant", ("response",)))),
    Layout("completion", ("prompt", "completion"), (
        Turn("system", ("system",)), Turn("user", ("prompt",)), Turn("assistant", ("completion",)))),
)
LEARNED_ROLE = "assistant"

_END = "</turn>\n"
_TURNS = "array<struct<role string, text string>>"


def gather_messages(rows: DataFrame, id_col: str = "conv_id", order_col: str = "turn",
                    role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``id`` and ``messages`` for dialogues that are stored with one row per message.

    Messages with the same place, or with none (these come first), are ordered by
    role and text; repeated rows stay repeated.  A dialogue becomes one row, so it
    has to fit into one.
    """
    message = F.struct(F.col(order_col).alias("at"), F.col(role_col).alias("role"), F.col(text_col).alias("content"))
    return (rows.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(message)).alias("messages"))
                .withColumn("messages", F.transform("messages", lambda m: F.struct(m["role"], m["content"]))))


def _present(schema: StructType, path: str) -> Column | None:
    """Whether a record has a value at ``path``; None if the table has no such field of the right type."""
    name, _, inner = path.partition("[].")
    kind = schema[name].dataType if name in schema.names else None
    if not inner:
        fits = isinstance(kind, StringType) or isinstance(kind, ArrayType) and isinstance(kind.elementType, StructType)
        return F.col(f"`{name}`").isNotNull() if fits else None
    if not (isinstance(kind, ArrayType) and isinstance(kind.elementType, StructType)
            and inner in kind.elementType.names):
        return None
    return F.coalesce(F.exists(f"`{name}`", lambda m: m[inner].isNotNull()), F.lit(False))


def _hash_of(paths: Column) -> Column:
    return F.xxhash64(F.array_join(paths, "\n"))


def fingerprint(schema: StructType, layouts: Sequence[Layout] = LAYOUTS) -> Column:
    """The hash of the field paths, among those that the layouts name, that hold a value in a record."""
    known = sorted({path for layout in layouts for path in layout.paths()})
    found = [(path, _present(schema, path)) for path in known]
    return _hash_of(F.array_compact(F.array(
        F.lit(None).cast("string"), *[F.when(has, F.lit(path)) for path, has in found if has is not None])))


def layout_fingerprints(layouts: Sequence[Layout] = LAYOUTS) -> dict[str, list[list[str]]]:
    """Every set of field paths that belongs to a layout, by the layout's name."""
    owner: dict[tuple[str, ...], str] = {}
    for layout in layouts:
        optional = [p for p in layout.paths() if p not in layout.needs]
        for n in range(len(optional) + 1):
            for some in combinations(optional, n):
                paths = tuple(sorted({*layout.needs, *some}))
                if owner.setdefault(paths, layout.name) != layout.name:
                    raise ValueError(f"layouts {owner[paths]} and {layout.name} both claim {', '.join(paths)}")
    return {layout.name: [list(p) for p, name in owner.items() if name == layout.name] for layout in layouts}


def _read_as(layout: Layout, schema: StructType) -> Column:
    """The turns of a record that has this layout."""
    def text(value: Column) -> Column:
        return F.coalesce(value, F.lit(""))

    if isinstance(layout.turns, Messages):
        items, role, content, roles = layout.turns
        fields = schema[items].dataType.elementType.names

        def turn(m: Column) -> Column:
            named = text(m[role].cast("string")) if role in fields else F.lit("")
            known = named
            for old, new in roles:
                known = F.when(named == old, F.lit(new)).otherwise(known)
            return F.struct(known.alias("role"),
                            (text(m[content].cast("string")) if content in fields else F.lit("")).alias("text"))
        return F.transform(f"`{items}`", turn).cast(_TURNS)
    turns = []
    for role, names in layout.turns:
        if held := [F.col(f"`{n}`") for n in names if _present(schema, n) is not None]:
            turns.append(F.when(F.coalesce(*held).isNotNull(), F.struct(
                F.lit(role).alias("role"), F.concat_ws("\n\n", *held).alias("text"))))
    return F.array_compact(F.array(*turns)).cast(_TURNS)


def read_records(records: DataFrame, id_col: str = "id", layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """``id``, ``layout`` and ``turns`` (role and text) of every record.

    Where no layout has the record's fingerprint, ``layout`` and ``turns`` are
    NULL, so that new layouts show up instead of getting lost.  NULL roles and
    texts of messages are empty.  Other columns are ignored.
    """
    sets = layout_fingerprints(layouts)
    usable = [x for x in layouts if all(_present(records.schema, p) is not None for p in x.needs)]
    marked = records.withColumn("__mark", fingerprint(records.schema, layouts))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(_TURNS)
    for layout in usable:
        # Hashes of constants, which Spark computes once while planning.
        fits = F.col("__mark").isin(*[_hash_of(F.array(*map(F.lit, paths))) for paths in sets[layout.name]])
        name = F.when(fits, F.lit(layout.name)).otherwise(name)
        turns = F.when(fits, _read_as(layout, records.schema)).otherwise(turns)
    return marked.select(F.col(id_col).alias("id"), name.alias("layout"), turns.alias("turns"))


def escape(text: Column) -> Column:
    """The text with one more backslash in everything that looks like a mark of the template."""
    return F.regexp_replace(text, r"<(\\*)(/?turn)", r"<\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)(/?turn)", r"<$1$2")


def format_turns(turns: Column, learned: str = LEARNED_ROLE) -> Column:
    """``text`` and ``mask`` of a dialogue.

    The mask has one entry per turn: how many characters to ``skip`` from the end
    of the last entry, and how many to ``learn``, which are the texts of the
    learned role without any mark.
    """
    pieces = F.transform(turns, lambda t: F.struct(
        F.concat(F.lit("<turn "), F.url_encode(t["role"]), F.lit(">")).alias("head"),
        escape(t["text"]).alias("body"), (t["role"] == learned).alias("learned")))
    return let(pieces, lambda p: F.struct(
        F.array_join(F.transform(p, lambda x: F.concat(x["head"], x["body"], F.lit(_END))), "").alias("text"),
        F.transform(p, lambda x, i: F.struct(
            (F.char_length(x["head"]) + F.when(i > 0, len(_END)).otherwise(0)
             + F.when(x["learned"], 0).otherwise(F.char_length(x["body"]))).alias("skip"),
            F.when(x["learned"], F.char_length(x["body"])).otherwise(0).alias("learn"))).alias("mask")))


def _pieces(text: Column) -> Column:
    """The turns of a formatted text, still escaped and without their end marks."""
    return let(F.split(text, _END), lambda p: F.slice(p, 1, F.size(p) - 1))


def read_turns(text: Column) -> Column:
    """The turns that a formatted text was made of."""
    return F.transform(_pieces(text), lambda p: F.struct(
        F.url_decode(F.regexp_extract(p, "^<turn ([^>]*)>", 1)).alias("role"),
        unescape(F.regexp_replace(p, "^<turn [^>]*>", "")).alias("text")))


def read_learned(text: Column, mask: Column) -> Column:
    """The texts under the mask, as they were before formatting."""
    under = F.zip_with(_pieces(text), F.transform(mask, lambda m, i: F.struct(
        (m["skip"] - F.when(i > 0, len(_END)).otherwise(0)).alias("skip"), m["learn"])),
        lambda p, m: F.when(m["learn"] > 0, unescape(F.substr(p, m["skip"] + 1, m["learn"]))))
    return F.array_compact(under)


def format_chats(records: DataFrame, id_col: str = "id", layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """``id``, ``layout``, formatted ``text`` and loss ``mask`` of every record.

    Records of unknown layout have NULL in the last three.  A dialogue without
    turns gives an empty text, an empty table an empty result.
    """
    return (read_records(records, id_col, layouts)
            .withColumn("formatted", F.when(F.col("turns").isNotNull(), format_turns(F.col("turns"))))
            .select("id", "layout", "formatted.text", "formatted.mask"))
