"""Training windows from conversations, within a token budget.

Running sums of the turns' tokens place every turn in a window; windows begin and end
between turns.  Each window starts with the conversation's system turn and repeats a
little of what came before; repeated turns are masked, so that each assistant text is a
training target exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardtide.llm.numbering import number_rows

BEGIN, END = "<|im_start|>", "<|im_end|>"
# Strings that tokenizers may read as control tokens; none begins within another.
CONTROL = r"([<\[])(\\*)(\|im_start\|>|\|im_end\|>|/?s>|/?INST\])"
ESCAPED = r"([<\[])\\(\\*)(\|im_start\|>|\|im_end\|>|/?s>|/?INST\])"
BUDGET = 2048
HISTORY = 256
# Turns whose tokens are summed up in one piece; longer conversations are summed by pieces.
PIECE = 256


def escape(text: Column) -> Column:
    """Put one backslash more after the first character of every control string."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``: take one backslash out again."""
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def token_estimate(text: Column) -> Column:
    """A turn's cost: a token for every four characters begun, and four for its marks."""
    return F.ceil(F.length(text) / 4) + 4


def _running_tokens(rows: DataFrame) -> DataFrame:
    """Add ``start``: the tokens of the conversation's turns before this one, the system turn aside."""
    rows = rows.withColumn("piece", F.floor(F.col("_row_no") / PIECE))
    sums = rows.groupBy("conv", "piece").agg(F.sum("tokens").alias("sum"))
    ahead = F.sum("sum").over(Window.partitionBy("conv").orderBy("piece")) - F.col("sum")
    within = F.sum("tokens").over(Window.partitionBy("conv", "piece").orderBy("_row_no")) - F.col("tokens")
    return rows.withColumn("within", within).join(sums.select("conv", "piece", ahead.alias("ahead")), ["conv", "piece"]).withColumn(
        "start", F.col("ahead") + F.col("within")
    )


def chat_windows(
    turns: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    budget: int = BUDGET,
    history: int = HISTORY,
) -> DataFrame:
    """One row per window: the conversation's id, ``window``, ``formatted``, ``loss`` and ``n_repeated``.

    ``formatted`` is the window's text; ``loss`` holds the ``start`` and ``end`` (code
    points, end exclusive) of the assistant texts to learn; the first ``n_repeated``
    turns of the window have been in an earlier one.  Turns are never cut: a turn
    larger than the budget stands alone with the system turn.  Turns that share a number
    are ordered by role and text; null numbers come first; null roles and texts are
    empty.  Rows without a conversation id form one conversation.
    """
    rows = turns.select(
        F.coalesce(F.concat(F.lit("="), F.col(conv_col).cast("string")), F.lit("")).alias("conv"),
        F.col(conv_col).alias("id"),
        F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    ).withColumn("tokens", token_estimate(F.col("text")))
    rows = number_rows(rows, [F.col("turn"), F.col("role"), F.col("text")], F.col("conv"))
    leads = (F.col("_row_no") == 0) & (F.col("role") == "system")
    system = rows.where(leads).select("conv", "id", "role", "text", F.col("tokens").alias("system_tokens"))
    rest = _running_tokens(rows.where(~leads)).join(system.select("conv", "system_tokens"), "conv", "left")

    # A window takes the turns that begin within half of what is free; the last may fill
    # the other half.  A turn longer than that has a window of its own, and what follows
    # it begins in a later stretch.
    free = F.lit(budget - history) - F.coalesce("system_tokens", F.lit(0))
    half = F.greatest(F.floor(free / 2), F.lit(1))
    window = F.floor(F.col("start") / half) * 2 + (F.col("tokens") > half).cast("long")
    placed = rest.select("conv", "id", "_row_no", "role", "text", "start", window.alias("window"))
    begins = placed.groupBy("conv", "window").agg(F.min("start").alias("begin"))

    near = F.floor(F.col("begin") / history)
    own = F.floor(F.col("start") / history)
    repeats = (
        placed.drop("window")
        .withColumn("near", F.explode(F.array(own, own + 1)))
        .join(begins.withColumn("near", near), ["conv", "near"])
        .where((F.col("start") < F.col("begin")) & (F.col("begin") - F.col("start") <= history))
    )
    lead = system.join(begins, "conv", "left")
    piece = lambda number, repeated: F.struct(number.cast("long").alias("number"), repeated.alias("repeated"), "role", "text").alias("piece")
    pieces = (
        placed.select("conv", "id", "window", piece(F.col("_row_no"), F.lit(False)))
        .union(repeats.select("conv", "id", "window", piece(F.col("_row_no"), F.lit(True))))
        .union(lead.select("conv", "id", F.coalesce("window", F.lit(0)), piece(F.lit(-1), F.coalesce(F.col("begin") > 0, F.lit(False)))))
    )
    windows = pieces.groupBy("conv", "window").agg(F.first("id").alias(conv_col), F.array_sort(F.collect_list("piece")).alias("pieces"))
    parts = F.transform(
        "pieces",
        lambda p: F.struct(
            F.concat(F.lit(BEGIN), F.url_encode(p["role"]), F.lit("\n")).alias("head"),
            escape(p["text"]).alias("body"),
            ((p["role"] == "assistant") & ~p["repeated"]).alias("learn"),
        ),
    )
    tail = END + "\n"
    spans = F.expr(f"""aggregate(parts, named_struct('at', 0, 'loss', cast(array() as array<struct<start:int,end:int>>)),
        (acc, p) -> named_struct('at', acc.at + length(p.head) + length(p.body) + {len(tail)}, 'loss', if(p.learn,
            concat(acc.loss, array(named_struct('start', acc.at + length(p.head), 'end', acc.at + length(p.head) + length(p.body)))), acc.loss)),
        acc -> acc.loss)""")
    return windows.withColumn("parts", parts).select(
        conv_col,
        "window",
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(tail))), "").alias("formatted"),
        spans.alias("loss"),
        F.size(F.filter("pieces", lambda p: p["repeated"])).alias("n_repeated"),
    )


def read_turns(formatted: str = "formatted") -> Column:
    """The turns of a formatted window, as an array of ``role`` and ``text``."""
    pattern = F.lit(r"(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n")
    both = F.arrays_zip(F.regexp_extract_all(formatted, pattern, F.lit(1)).alias("role"), F.regexp_extract_all(formatted, pattern, F.lit(2)).alias("text"))
    return F.transform(both, lambda t: F.struct(F.url_decode(t["role"]).alias("role"), unescape(t["text"]).alias("text")))


def conversation_digests(windows: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """What the windows of each conversation say, read back from their formatted text.

    Returns the id, n_turns, turns_sha256 (role and text of each turn, a line each),
    loss_chars, loss_sha256 (the texts under the loss mask, joined) and formatted_chars.
    A digest covers a whole conversation, which has to fit one row for that.
    """
    fresh = F.expr("slice(turns, n_repeated + 1, greatest(size(turns) - n_repeated, 0))")
    said = F.array_join(F.transform("fresh", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.transform("loss", lambda s: unescape(F.substring("formatted", s["start"] + 1, s["end"] - s["start"])))
    read = (
        windows.withColumn("turns", read_turns())
        .withColumn("fresh", fresh)
        .select(
            conv_col,
            F.size("fresh").alias("n"),
            F.length("formatted").alias("chars"),
            F.struct("window", said.alias("said"), F.array_join(learned, "").alias("learned")).alias("part"),
        )
    )
    whole = read.groupBy(conv_col).agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.array_sort(F.collect_list("part")).alias("parts")
    )
    joined = lambda field: F.array_join(F.col(f"parts.{field}"), "")
    return whole.select(
        conv_col,
        "n_turns",
        F.sha2(joined("said").cast("binary"), 256).alias("turns_sha256"),
        F.length(joined("learned")).cast("long").alias("loss_chars"),
        F.sha2(joined("learned").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
