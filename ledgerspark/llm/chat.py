"""Chat records of many layouts as canonical turns, and turns as training text with a loss mask.

Records are variants: prompts with completions, instructions with inputs and outputs, or lists of
messages under several names. The nested field paths of a record, hashed, are its fingerprint, which
selects the declarative mapping that turns it into ``role`` and ``text`` pairs.

The template marks turns with control strings. Texts may contain these or those of other common
templates; they are escaped there, so that no text can pretend to be a turn, and can be read back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: The start of any control string: ``<|``, ``<s>``, ``</s>``, ``[INST]`` or ``[/INST]``, with escape marks after its bracket.
CONTROL = r"(<(?=!*(?:\||/?s>))|\[(?=!*/?INST\]))"
ESCAPED = r"(<(?=!+(?:\||/?s>))|\[(?=!+/?INST\]))!"
TURNS = "array<struct<role:string,text:string>>"
LEARNED_ROLE = "assistant"
#: Names that other layouts use for the roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Layout:
    """Where a layout keeps its turns: a list with role and text fields, or one field per role, in order."""

    items: str | None = None
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()

    def paths(self) -> list[str]:
        if self.items:
            return sorted([f"{self.items}[].{self.role}", f"{self.items}[].{self.text}"])
        return sorted(field for _, field in self.fields)

    def turns(self, record: Column) -> Column:
        if self.items:
            kind = f"array<struct<`{self.role}`:string,`{self.text}`:string>>"
            return F.transform(F.try_variant_get(record, f"$.{self.items}", kind),
                               lambda m: F.struct(m[self.role].alias("role"), m[self.text].alias("text")))
        found = F.array(*[F.struct(F.lit(role).alias("role"), F.try_variant_get(record, f"$.{field}", "string").alias("text"))
                          for role, field in self.fields])
        return F.filter(found, lambda t: t["text"].isNotNull() & (t["text"] != ""))


LAYOUTS = [
    Layout("messages", "role", "text"),
    Layout("messages", "role", "content"),
    Layout("conversations", "from", "value"),
    Layout(fields=(("user", "prompt"), ("assistant", "completion"))),
    Layout(fields=(("user", "prompt"), ("assistant", "response"))),
    Layout(fields=(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Layout(fields=(("user", "instruction"), ("assistant", "output"))),
    Layout(fields=(("user", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout(fields=(("user", "question"), ("assistant", "answer"))),
]


def fingerprint(record: Column, layouts: list[Layout]) -> Column:
    """A hash of the record's nested field paths, as far as any layout uses them."""
    used = sorted({path for layout in layouts for path in layout.paths()})
    has = []
    for path in used:
        items, _, field = path.rpartition("[].")
        place = F.schema_of_variant(F.try_variant_get(record, f"$.{items}", "variant")) if items else F.schema_of_variant(record)
        start = "^ARRAY<OBJECT<" if items else "^OBJECT<"
        has.append(F.when(place.rlike(rf"{start}(?:[^<>]*, )?`?{field}`?: "), path))
    return F.xxhash64(F.array_compact(F.array(*has)))


def canonical_turns(records: DataFrame, layouts: list[Layout] = LAYOUTS) -> DataFrame:
    """``records (conv_id, record)`` with ``turns``; null for a record of no known layout."""
    marked = records.withColumn("_fingerprint", fingerprint(F.col("record"), layouts))
    turns = F.coalesce(*[F.when(F.col("_fingerprint") == F.xxhash64(F.array(*map(F.lit, layout.paths()))), layout.turns(F.col("record")))
                         for layout in layouts])
    names = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    clean = F.transform(turns, lambda t: F.struct(F.coalesce(F.element_at(names, t["role"]), t["role"], F.lit("")).alias("role"),
                                                  F.coalesce(t["text"], F.lit("")).alias("text")))
    return marked.withColumn("turns", clean.cast(TURNS)).drop("_fingerprint")


def escape(text: Column) -> Column:
    """One more mark in every control string of a text."""
    return F.regexp_replace(text, CONTROL, "$1!")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1")


def format_turns(conversations: DataFrame) -> DataFrame:
    """``conversations (turns)`` with ``formatted`` and ``loss_spans``.

    A loss span holds the ``start`` and ``length``, in characters of ``formatted``, of an assistant's
    text without its control strings. No turns give an empty text; null turns give nulls.
    """
    parts = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("head"), escape(t["text"]).alias("body"),
        (t["role"] == LEARNED_ROLE).alias("learned")))
    whole = F.array_join(F.transform("_parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    sizes = F.transform("_parts", lambda p: F.length(p["head"]) + F.length(p["body"]) + len(END))
    spans = F.transform("_parts", lambda p, k: F.when(p["learned"], F.struct(
        (F.aggregate(F.slice("_sizes", F.lit(1), k), F.lit(0), lambda a, b: a + b) + F.length(p["head"])).alias("start"),
        F.length(p["body"]).alias("length"))))
    return (conversations.withColumn("_parts", parts).withColumn("_sizes", sizes)
            .withColumn("formatted", whole).withColumn("loss_spans", F.array_compact(spans)).drop("_parts", "_sizes"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text."""
    pattern = F.lit(r"(?s)<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>")
    roles, texts = (F.regexp_extract_all(formatted, pattern, F.lit(k)) for k in (1, 2))
    return F.zip_with(roles, texts, lambda role, text: F.struct(unescape(role).alias("role"), unescape(text).alias("text")))


def read_learned(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def records_of_rows(rows: DataFrame) -> DataFrame:
    """``rows (conv_id, turn, role, text)`` as one record per conversation, a list of messages in order of ``turn``."""
    messages = F.transform(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))),
                           lambda m: F.struct(F.coalesce(m["role"], F.lit("")).alias("role"), F.coalesce(m["text"], F.lit("")).alias("text")))
    return rows.groupBy("conv_id").agg(messages.alias("messages")).select(
        "conv_id", F.to_variant_object(F.struct("messages")).alias("record"))
