"""Formatting conversations as training windows of a token budget, in built-in functions only.

A turn is written as ``<turn><role>ROLE</role>TEXT</turn>`` and a line feed. Inside roles and
texts these four marks get a backslash after their ``<``, or one more if they have some already.
That is reversible, and leaves all other text as it is.

Prefix sums of the turns' tokens cut a conversation into blocks of bounded size. Each block works
out where its last window would end for every turn at which its first might begin. Chaining these
small tables gives the same windows as reading the conversation from its start, although no task
gathers a whole conversation.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tidewatch.plans.frames import join_null_safe
from tidewatch.plans.ordering import OrderedGroups
from tidewatch.plans.scratch import materialize

TURN_START = "<turn><role>"
TEXT_START = "</role>"
TURN_END = "</turn>\n"
_TAG_SUFFIX_PATTERN = r"\\*+/?(?:turn|role)>"
_TOKEN_PATTERN = r" ?(?:[A-Za-z]{1,3}|[0-9]{1,2}|\S)|\s"
_WINDOWS_PER_BLOCK = 16
_BLOCKS_PER_GROUP = 64
_ORDER = ["lacks_number", "turn", "role", "text"]


@dataclass(frozen=True)
class WindowBudget:
    """A window's tokens, and how many turns and tokens of them may repeat what came before."""

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 384

    def __post_init__(self):
        if self.history_turns < 0 or not 0 <= self.history_tokens < self.tokens:
            raise ValueError(f"{self} leaves no room for new turns")


def estimate_tokens(text: Column) -> Column:
    """Count pieces of three letters, two digits or one other character, with any space before.

    Byte-pair encoding cuts unfamiliar words about like that. Familiar ones are counted too high.
    """
    return regexp_count(text, lit(_TOKEN_PATTERN))


def escape(text: Column) -> Column:
    return regexp_replace(text, f"<({_TAG_SUFFIX_PATTERN})", r"<\\$1")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"<\\({_TAG_SUFFIX_PATTERN})", "<$1")


def format_conversations(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """The windows of conversations given as ``conv_id``, ``turn``, ``role`` and ``text`` rows.

    Each turn is new in exactly one window. Before its new turns, a window repeats the system turn
    that opened the conversation, if any, and as much recent history as the budget allows. Only
    the text of new assistant turns is under the loss mask, so nothing is learned twice.

    Gives ``conv_id``, ``first_turn`` (the place of the first new turn, from 0), ``text``,
    ``n_tokens``, ``repeated_turns`` and ``loss_spans`` (``start`` from 0 and ``length``, in code
    points). ``count_tokens`` gets a formatted turn, and may also read a column of exact counts.

    Turns are never cut: one that is too long gets a window of its own, which exceeds the budget.
    A null role or text is empty, and null ids are one conversation. Null turn numbers come last,
    ties go by role and text, and a repeated row is a repeated turn. Other columns are ignored.
    No rows give no rows.
    """
    placed = _with_prefix_sums(turns, count_tokens)
    systems = placed.where("opens").selectExpr(
        "conv_id", "formatted system", "end system_tokens"
    )
    blocks = join_null_safe(
        _build_token_blocks(placed, budget), systems, ["conv_id"], "left"
    )
    blocks = materialize(
        _with_window_bounds(blocks.fillna({"system": "", "system_tokens": 0}), budget)
    )
    return _written(_build_windows(_with_entry_index(blocks)))


def parse_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of each turn in a window, as they were before formatting."""
    bodies = regexp_extract_all(formatted, lit(f"(?s){TURN_START}(.*?){TURN_END}"), 1)
    halves = transform(bodies, lambda body: split(body, TEXT_START, 2))
    return transform(
        halves,
        lambda two: struct(
            unescape(two[0]).alias("role"), unescape(two[1]).alias("text")
        ),
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under a window's loss mask, as they were before formatting."""
    return transform(
        loss_spans, lambda s: unescape(formatted.substr(s.start + 1, s["length"]))
    )


def _with_prefix_sums(
    turns: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Each ``formatted`` turn, its ``place``, and the tokens up to its ``start`` and ``end``."""
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    head = concat(lit(TURN_START), escape(role), lit(TEXT_START))
    formatted = concat(head, escape(text), lit(TURN_END))
    plain = turns.select(
        "conv_id",
        isnull("turn").alias("lacks_number"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        greatest(count_tokens(formatted), lit(1)).cast("long").alias("tokens"),
    )
    ordered = OrderedGroups.of(plain, ["conv_id"], _ORDER)
    summed = ordered.running_sum(number=lit(1), end=col("tokens")).rows()
    return summed.select(
        "conv_id",
        expr("number - 1 AS place"),
        expr("end - tokens AS start"),
        "end",
        expr("number = 1 AND role = 'system' AS opens"),
        when(role == "assistant", F.length(head)).alias("loss_offset"),
        formatted.alias("formatted"),
    )


def _build_token_blocks(placed: DataFrame, budget: WindowBudget) -> DataFrame:
    """The ``turns`` that windows beginning in each block of tokens may hold.

    The block's own turns are those from index ``own`` up to ``beyond``. A window of an earlier
    block may take the first ``lent`` of them.
    """
    size = _WINDOWS_PER_BLOCK * budget.tokens
    home = f"start div {size}"
    first = f"least(start, end - {budget.tokens}) div {size}"
    last = f"(start + {budget.history_tokens}) div {size}"
    # The second turn joins an opening system turn, however long they are.
    numbers = expr(
        f"array_union(sequence({first}, {last}), array(IF(place = 1, 0, {home})))"
    )
    turn = struct("place", "start", "end", "opens", "loss_offset", "formatted")
    return (
        placed.withColumn("block", explode(numbers))
        .groupBy("conv_id", "block")
        .agg(
            sort_array(collect_list(turn)).alias("turns"),
            expr(f"int(count_if({home} < block)) AS own"),
            expr(f"int(count_if({home} <= block)) AS beyond"),
            expr(
                f"int(count_if({home} = block AND ({first} < block OR place = 1))) AS lent"
            ),
            expr(f"max(end) < {size} AS is_whole"),
        )
        .where("own < beyond")
    )


def _window_token_count(first: Column, last: Column) -> Column:
    """The tokens of a window over these indices of ``turns``; null beyond their end."""
    opening = get("turns", first)
    retained = when(opening.opens, 0).otherwise(col("system_tokens"))
    return retained + get("turns", last).end - opening.start


def _with_window_bounds(blocks: DataFrame, budget: WindowBudget) -> DataFrame:
    """Add where a window would have its ``histories`` and ``stops``, for each first new turn."""
    turns = col("turns")
    steps = lit([1 << bit for bit in reversed(range(budget.tokens.bit_length()))])

    def history(new: Column) -> Column:
        def may_begin(first: Column) -> Column:
            is_recent = turns[new].start - turns[first].start <= budget.history_tokens
            return (first == new) | is_recent & (
                _window_token_count(first, new) <= budget.tokens
            )

        recent = sequence(greatest(new - budget.history_turns, lit(0)), new)
        return F.filter(recent, may_begin)[0]

    def stop(first: Column, new: Column) -> Column:
        def extend(end: Column, step: Column) -> Column:
            fits = _window_token_count(first, end + step - 1) <= budget.tokens
            return when(fits, end + step).otherwise(end)

        shortest = least(new + 1 + turns[new].opens.cast("int"), F.size(turns))
        return aggregate(steps, shortest, extend)

    histories = transform(expr("sequence(0, beyond - 1)"), history)
    return blocks.withColumn("histories", histories).withColumn(
        "stops", transform("histories", stop)
    )


def _with_entry_index(blocks: DataFrame) -> DataFrame:
    """Add the ``entry``: the index of the first turn that no window of an earlier block holds."""
    last_block = blocks.agg(F.max("block")).first()[0]
    if not last_block:
        return blocks.withColumn("entry", lit(0))
    base = col("turns")[0].place

    def follow(jumps: Column, indices: Column) -> Column:
        return transform(indices, lambda index: coalesce(get(jumps, index), index))

    doublings = expr("sequence(0, ceil(log2(beyond)))")
    possible = expr("sequence(own, own + lent)")
    exits = aggregate(
        doublings,
        "stops",
        lambda jumps, _: follow(jumps, jumps),
        lambda out: follow(out, possible),
    )
    hops = blocks.where("NOT is_whole").select(
        "conv_id",
        "block",
        (base + col("own")).alias("first"),
        transform(exits, lambda index: base + index).alias("exits"),
    )
    entries = materialize(_compute_block_entries(materialize(hops), last_block))
    entry = coalesce(col("entry") - base, lit(0)).cast("int")
    return join_null_safe(blocks, entries, ["conv_id", "block"], "left").withColumn(
        "entry", entry
    )


def _compute_block_entries(hops: DataFrame, last_block: int) -> DataFrame:
    """The place at which each block is entered, given its ``exits`` for places from ``first`` on.

    A bounded group of blocks acts like one block, so the groups' entries are found the same way.
    """
    keys = ["conv_id", "block"]
    if not last_block:
        return hops.select(*keys, col("first").alias("entry"))
    groups = hops.groupBy(
        "conv_id", expr(f"block div {_BLOCKS_PER_GROUP} AS block")
    ).agg(sort_array(collect_list(struct("block", "first", "exits"))).alias("hops"))

    def through(place: Column, hop: Column) -> Column:
        return get(hop.exits, (place - hop.first).cast("int"))

    def entered(hop: Column, number: Column) -> Column:
        place = aggregate(F.slice("hops", 1, number), "entry", through)
        return struct(hop.block.alias("block"), place.alias("entry"))

    head = col("hops")[0]
    exits = transform(
        head.exits, lambda _, n: aggregate("hops", head.first + n, through)
    )
    merged = groups.select(*keys, head.first.alias("first"), exits.alias("exits"))
    above = _compute_block_entries(merged, last_block // _BLOCKS_PER_GROUP)
    return join_null_safe(groups, above, keys, "inner").select(
        "conv_id", inline(transform("hops", entered))
    )


def _build_windows(blocks: DataFrame) -> DataFrame:
    """From each block's entry on, every window begins where the one before it stops."""
    turns = col("turns")

    def go_on(begun: Column, index: Column) -> Column:
        stop = get("stops", index)
        has_next = (element_at(begun, -1) == index) & (stop < col("beyond"))
        return when(has_next, array_append(begun, stop)).otherwise(begun)

    def window(new: Column) -> Column:
        first = get("histories", new)
        stop = get("stops", new)
        return struct(
            get(turns, new).place.alias("first_turn"),
            when(turns[first].opens, "").otherwise(col("system")).alias("retained"),
            F.slice(turns, first + 1, stop - first).alias("turns"),
            (new - first).alias("history_turns"),
            _window_token_count(first, stop - 1).alias("n_tokens"),
        )

    begun = aggregate(expr("sequence(own, beyond - 1)"), array("entry"), go_on)
    return blocks.where("entry < beyond").select(
        "conv_id", inline(transform(begun, window))
    )


def _written(windows: DataFrame) -> DataFrame:
    def add_length(offsets: Column, text: Column) -> Column:
        return array_append(offsets, element_at(offsets, -1) + F.length(text))

    def loss_span(turn: Column, index: Column) -> Column:
        start = col("offsets")[index] + turn.loss_offset
        length = col("offsets")[index + 1] - len(TURN_END) - start
        is_target = turn.loss_offset.isNotNull() & (index >= col("history_turns"))
        return when(is_target, struct(start.alias("start"), length.alias("length")))

    offsets = aggregate("turns.formatted", array(F.length("retained")), add_length)
    return windows.withColumn("offsets", offsets).select(
        "conv_id",
        "first_turn",
        concat("retained", array_join("turns.formatted", "")).alias("text"),
        "n_tokens",
        expr("history_turns + int(retained <> '') AS repeated_turns"),
        array_compact(transform("turns", loss_span)).alias("loss_spans"),
    )
