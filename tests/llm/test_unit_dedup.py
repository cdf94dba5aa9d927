import random
import re
import unicodedata
from collections import Counter
from itertools import groupby, pairwise
from zlib import crc32

import pytest
from pyspark.sql.functions import col

from tests.llm.samples import (
    frame,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tidewatch.llm import queries
from tidewatch.llm.unit_dedup import MinWordThresholds, remove_repeated_units


def words_of(text):
    return tuple(unicodedata.normalize("NFKC", text).casefold().split())


def passages(sentences, min_words):
    """Yield the shortest spans of at least ``min_words`` words starting or ending at each sentence."""
    for anchor in range(len(sentences)):
        for indices in range(anchor, len(sentences)), range(anchor, -1, -1):
            n_words = 0
            for i in indices:
                if (n_words := n_words + len(sentences[i])) >= min_words:
                    yield min(anchor, i), max(anchor, i) + 1
                    break


def drop_seen_clauses(sentence, position, seen):
    """Drop 12-word clauses with an earlier, non-overlapping occurrence; add new ones to ``seen``."""
    words = re.findall(r"\s*\S+\s*", sentence, re.ASCII)
    removed = set()
    if len(words) <= 12:
        return sentence
    for i in range(len(words) - 11):
        clause = words_of("".join(words[i : i + 12]))
        if i in (0, len(words) - 12) or crc32(clause[0].encode()) % 8 == 0:
            if seen.setdefault(clause, (position, i + 12)) <= (position, i):
                removed.update(range(i, i + 12))
    return "".join(word for i, word in enumerate(words) if i not in removed)


def find_duplicate_spans(rows):
    """Yield ``(doc_id, start, end)`` for spans whose 51-word windows all occur in earlier texts."""
    seen = {}
    for doc_id, text in sorted(rows):
        matches = list(re.finditer(rb"\S+", text.encode()))
        words = tuple(match[0] for match in matches)
        starts = range(len(words) - 50)
        first_doc_ids = [
            seen.setdefault(hash(words[i : i + 51]), doc_id) for i in starts
        ]
        for is_duplicate, run in groupby(starts, lambda i: first_doc_ids[i] != doc_id):
            if is_duplicate and (run := list(run)):
                yield doc_id, matches[run[0]].start(), matches[run[-1] + 50].end()


def brute_force_unit_dedup(rows, min_words):
    """Yield deduplicated texts by scanning the corpus in order and tracking first occurrences."""
    seen, seen_lines, seen_clauses = {}, set(), {}

    def is_repeat(start, stop):
        return seen.setdefault(words[start:stop], (doc_id, stop)) <= (doc_id, start)

    for doc_id, text in sorted(rows):
        sentences = re.findall(r".*?(?:[.!?]\s+|\n\s*)|.+", text, re.ASCII)
        words, removed = tuple(map(words_of, sentences)), set()
        for repeated, run in groupby(range(len(words)), lambda i: is_repeat(i, i + 1)):
            run = list(run)
            if (
                repeated
                and sum(len(words[i]) for i in run if len(words[i]) >= 4) >= min_words
            ):
                removed.update(run)
            removed.update(i for i in run if repeated and len(words[i]) >= 8)
        line_ends = {i + 1 for i, sentence in enumerate(sentences) if "\n" in sentence}
        for start, stop in pairwise(sorted({0, *line_ends, len(words)})):
            if (line := words[start:stop]) in seen_lines and sum(map(len, line)) >= 4:
                removed.update(range(start, stop))
            seen_lines.add(line)
        for start, stop in sorted(passages(words, min_words)):
            if is_repeat(start, stop):
                removed.update(range(start, stop))
        trimmed = [
            drop_seen_clauses(s, (doc_id, i), seen_clauses)
            for i, s in enumerate(sentences)
        ]
        yield doc_id, "".join(
            sentence for i, sentence in enumerate(trimmed) if i not in removed
        )


def generate_one_word_sentences(seed, count, end="!! "):
    """Generate synthetic one-word sentences resembling spam or a menu."""
    words = random.Random(seed).choices(["BUY", "NOW", "WIN", "FREE", "CASH"], k=count)
    return "".join(word + end for word in words)


def run_dedup(spark, rows, **options):
    result = remove_repeated_units(frame(spark, rows), **options).collect()
    return {row.doc_id: (row.text, list(map(tuple, row.removed))) for row in result}


def test_keeps_earliest_line_and_reports_original_offsets(spark):
    rows = [(2, "é\nSame  LINE\nnew\nnew"), (1, "ｓame line\nx"), (None, "x\nlast")]
    assert run_dedup(spark, rows, unit="line", min_words=1) == {
        1: ("ｓame line\nx", []),
        2: ("é\nnew\n", [(3, 14), (18, 21)]),
        None: ("last", [(0, 2)]),
    }


def test_rank_takes_precedence_over_doc_id(spark):
    rows = [(1, "one\ntwo\n\nthree"), (2, "one two\n\none")]
    result = run_dedup(spark, rows, unit="paragraph", min_words=1, rank=-col("doc_id"))
    assert result == {1: ("three", [(0, 9)]), 2: ("one two\n\none", [])}


def test_duplicate_rows_keep_text_regardless_of_rank(spark):
    df = frame(
        spark, [(1, "a b", 1), (1, "a b", 2)], "doc_id long, text string, trust int"
    )
    result = remove_repeated_units(df, "line", min_words=1, rank=col("trust")).collect()
    assert [row.text for row in result] == ["a b", "a b"]


def test_removes_passage_within_line_but_keeps_short_matches(spark):
    rows = [
        (1, "No! Yes. A b c d. So. E f g h. End."),
        (2, "Go. A b c d. So. E f g h. Hm. Yes."),
    ]
    result = run_dedup(spark, [*rows, (3, "No! " * 9)], min_words=8)
    assert (result[2], result[3]) == (("Go. Hm. Yes.", [(4, 26)]), ("No! " * 9, []))


@pytest.mark.parametrize("end", ["!! ", "\n"])
def test_removes_duplicate_one_word_sentences_only_in_same_order(spark, end):
    original = generate_one_word_sentences(1, 60, end)
    unrelated = generate_one_word_sentences(2, 60, end)
    excerpt = end.join(original.split(end)[7:40]) + end
    rows = [
        (1, original),
        (2, unrelated),
        (3, original),
        (4, f"Before. {excerpt}After."),
    ]
    texts = {doc_id: text for doc_id, (text, _) in run_dedup(spark, rows).items()}
    assert texts == {1: original, 2: unrelated, 3: "", 4: "Before. After."}


def test_removes_whole_line_or_long_sentence_but_keeps_adjacent_short_matches(spark):
    line = "Read on. Share it!\n"
    sentence = "A b c d e f g h. "
    rows = [
        (1, f"{line}{sentence}Yes. I j k l. End."),
        (2, f"I j k l. {sentence}Hm.\n{line}Yes."),
    ]
    texts = {doc_id: text for doc_id, (text, _) in run_dedup(spark, rows).items()}
    assert texts == {1: rows[0][1], 2: "I j k l. Hm.\nYes."}


def test_removes_duplicate_clauses_and_supports_lower_thresholds(spark):
    words = [f"w{n} " for n in range(200)]
    rows = [
        (1, "".join(words) + "\nMenu\n"),
        (2, "own " + "".join(words[50:150]).upper() + "end"),
    ]
    result = run_dedup(
        spark, [*rows, (3, "Menu\nNew")], floors=MinWordThresholds(line=1)
    )
    remaining = result[2][0].split()
    assert (remaining[0], remaining[-1]) == ("own", "end") and len(remaining) < 40
    assert (result[1], result[3]) == ((rows[0][1], []), ("New", [(0, 5)]))
    with pytest.raises(ValueError, match="at least one word"):
        MinWordThresholds(clause=0)


def test_detects_nearly_all_duplicate_51_word_spans(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    removed = dict(
        queries.repeated_passages(spark, data_dir).select("doc_id", "removed").collect()
    )
    is_detected = [
        any(span.start < end and start < span.end for span in removed[doc_id])
        for doc_id, start, end in find_duplicate_spans(rows)
    ]
    assert sum(is_detected) > 0.97 * len(is_detected)


def test_preserves_edge_case_rows_and_removes_only_later_duplicate(spark):
    rows = edge_case_rows()
    documents = with_conflicting_columns(
        frame(spark, [*rows, (30, generate_text(20, 120))]), "rank", "n_spans"
    )
    result = remove_repeated_units(documents).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(
        [*rows, (30, "")]
    )
    assert {row["rank"] for row in result} == {"theirs"}


def test_handles_empty_input_and_rejects_unknown_unit(spark):
    assert run_dedup(spark, []) == {}
    with pytest.raises(ValueError, match="paragraph"):
        run_dedup(spark, [], unit="page")


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    result = queries.repeated_passages(spark, data_dir).collect()
    assert {row.doc_id: row.text for row in result} == dict(
        brute_force_unit_dedup(rows, 25)
    )


def test_removes_all_long_sentences_within_duplicate_51_word_spans(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    removed = dict(
        queries.repeated_passages(spark, data_dir).select("doc_id", "removed").collect()
    )
    seen, duplicate_spans = {}, set()
    for doc_id, text in sorted(rows):
        matches = list(re.finditer(rb"(\S+)\s*", text.encode()))
        words = tuple(match[1] for match in matches)
        for i in range(len(words) - 50):
            if seen.setdefault(hash(words[i : i + 51]), doc_id) != doc_id:
                sentence_ends = [j for j in range(i, i + 51) if words[j][-1] in b".!?"]
                duplicate_spans.update(
                    (doc_id, matches[a].end(), matches[b].end())
                    for a, b in pairwise(sentence_ends)
                    if b - a >= 8
                    and not any(b"\n" in match[0] for match in matches[a + 1 : b])
                )
    assert duplicate_spans
    for doc_id, start, end in duplicate_spans:
        assert any(span.start <= start and end <= span.end for span in removed[doc_id])
