"""Format conversations for training from a declarative template, with loss flags."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks, roles and turn order of a chat format.

    A turn is ``<turn ROLE>``, a line break, the text, a line break and ``</turn>``. ``follows`` lists
    the roles that may come after each role, "" being the start; ``ends`` lists those that may come
    last. The model learns the texts of the roles in ``learnt``, and no marks.
    """

    mark: str = "turn"
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    ends: tuple[str, ...] = ("assistant",)
    learnt: tuple[str, ...] = ("assistant",)

    @property
    def close(self) -> str:
        return f"\n</{self.mark}>\n"

    def opening(self, role: Column) -> Column:
        return F.concat(F.lit(f"<{self.mark} "), F.url_encode(role), F.lit(">\n"))

    def escape(self, text: Column) -> Column:
        """Put a backslash before each mark inside a text, and before backslashes in front of one."""
        return F.regexp_replace(text, rf"(?<!\\)\\*+</?{self.mark}", r"\\$0")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"(?<!\\)\\(\\*+</?{self.mark})", "$1")

    def accepts(self, roles: Column) -> Column:
        """Run the machine whose states are the roles over an array of roles."""
        moves = F.create_map(*[F.lit(x) for role, after in self.follows.items() for nxt in after for x in (f"{role}>{nxt}", nxt)])
        last = F.aggregate(roles, F.lit(""), lambda state, role: F.coalesce(
            F.try_element_at(moves, F.concat(state, F.lit(">"), role)), F.lit("refused")))
        return last.isin(*self.ends)


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row for each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``segments`` lists the formatted text in order as ``text`` and ``loss`` (whether the model
    learns it), and ``valid`` says whether the order of roles is allowed. Invalid conversations
    are formatted like the others. Turns follow their number; equal numbers follow role and text.
    Null roles and texts are empty, and rows with a null ``conv_id`` are one conversation.
    """
    empty = F.lit("")
    rows = turns.select("conv_id", F.struct("turn", F.coalesce(F.col("role").cast("string"), empty).alias("role"),
                                            F.coalesce(F.col("text").cast("string"), empty).alias("text")).alias("t"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    marked = lambda t: F.array(segment(template.opening(t["role"]), F.lit(False)),
                               segment(template.escape(t["text"]), t["role"].isin(*template.learnt)),
                               segment(F.lit(template.close), F.lit(False)))
    return (rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
            .select("conv_id", template.accepts(F.col("t.role")).alias("valid"), F.flatten(F.transform("t", marked)).alias("segments")))


def read_back(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Recover from ``segments`` the whole ``formatted`` text, its ``turns`` (role, text) and the ``learnt``
    text without escapes."""
    turns = F.filter(F.split("formatted", template.close), lambda part: part != "")
    head = len(template.mark) + 3
    turn = lambda part: F.struct(
        F.url_decode(F.substring(part, head, F.locate(">", part) - head)).alias("role"),
        template.unescape(F.substring(part, F.locate(">", part) + 2, F.length(part))).alias("text"))
    learnt = F.transform(F.filter("segments", lambda s: s.loss), lambda s: template.unescape(s.text))
    return (conversations.withColumn("formatted", F.array_join("segments.text", ""))
            .withColumn("turns", F.transform(turns, turn)).withColumn("learnt", F.array_join(learnt, "")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read the result back and return its counts and digests."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(format_conversations(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")
