"""All conversations in these tests are synthetic, except those loaded from the sample corpus."""

import hashlib
from collections import defaultdict
from itertools import product
from random import Random

from pyspark.sql import functions as F

from linkloom.llm.chat_format import (
    escape_control_tokens,
    format_paths,
    unescape_control_tokens,
)
from linkloom.llm.queries import chat_digests
from linkloom.llm.reply_trees import select_best_paths
from linkloom.llm.tables import SCHEMAS, load_table
from tests.compare import assert_same_rows, to_tuples
from tests.frames import get_physical_plan
from tests.llm.samples import EDGE_CASE_TEXTS, generate_prose, table

MESSAGE_SCHEMA = "conv_id int, message_id bigint, parent_id bigint, role string, text string, score float"
TURN_SCHEMA = SCHEMAS["conversations"]


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected_digests(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is None, turn, role is None, role or "", text or "")
        )
    results = []
    for conv_id, turns in conversations.items():
        turns = [turn[-2:] for turn in sorted(turns)]
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        results.append(
            (
                conv_id,
                len(turns),
                sha256_hex(transcript),
                len(assistant_text),
                sha256_hex(assistant_text),
            )
        )
    return results


def test_escaping_is_reversible_and_leaves_no_control_tokens(spark):
    parts = ["<", "[", "\\", "/", "s>", "ROLE]", "INST]", "é"]
    texts = table(
        spark, "text string", (("".join(combo),) for combo in product(parts, repeat=5))
    )
    for text, escaped, unescaped in to_tuples(
        texts.select(
            "text",
            escape_control_tokens("text"),
            unescape_control_tokens(escape_control_tokens("text")),
        )
    ):
        assert unescaped == text
        assert not any(
            token in escaped
            for token in "<s> </s> [ROLE] [/ROLE] [INST] [/INST]".split()
        )


def test_conversations_round_trip(spark, corpus):
    rows = to_tuples(load_table(spark, corpus, "conversations"))
    rows += [
        (-1, n // 2, "assistant" if n % 3 else "user", text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (-2, None, None, None),
        (-2, 4, "[/ROLE]</s>", "</"),
        *[(-2, 4, "assistant", "s>")] * 2,
    ]
    rows += [(-3, 3 * n, "assistant" if n % 2 else "user", str(n)) for n in range(150)]
    rows += [
        (-4, 0, "assistant", generate_prose(0, 200_000)),
        (-4, 1, "assistant", "\ufeff\ufffe"),
    ]
    digests = chat_digests(
        table(spark, TURN_SCHEMA, [*rows, (None, 0, "user", "lost")])
    )
    assert_same_rows(digests.drop("formatted_chars"), expected_digests(rows))
    assert not any(
        name in get_physical_plan(digests) for name in ("Python", "Pandas", "Arrow")
    )


def test_texts_are_shuffled_once_and_never_materialized(spark, corpus):
    plan = get_physical_plan(chat_digests(load_table(spark, corpus, "conversations")))
    assert plan.count("Exchange") == 1 and "conversations.parquet" in plan


def test_selects_best_paths_in_random_trees(spark, hot_keys):
    rng, rows, expected = Random(0), [], []
    for conv_id in range(12):
        reply_ids = range(1, 4 * conv_id + 1)
        parents = {0: None} | {
            n: rng.choice([0, n - 1, n - 1, n // 2]) for n in reply_ids
        }
        scores = {n: float(rng.randint(0, 3)) for n in parents}
        rows += [(conv_id, n, parents[n], "user", "", scores[n]) for n in parents]
        paths = {None: []}
        for n, parent in parents.items():
            paths[n] = [*paths[parent], n]
        leaf_paths = [paths[n] for n in parents if n not in parents.values()]
        leaf_paths.sort(
            key=lambda path: (
                -sum(map(scores.get, path)) / len(path),
                -len(path),
                path[-1],
            )
        )
        for branch, path in enumerate(leaf_paths[:3], 1):
            expected += [(conv_id, branch, turn, n) for turn, n in enumerate(path)]
    actual = select_best_paths(table(spark, MESSAGE_SCHEMA, rows), branches=3)
    assert_same_rows(actual.select("conv_id", "branch", "turn", "message_id"), expected)


def test_handles_orphans_cycles_and_duplicates(spark):
    rows = [
        (1, 1, 99, "user", "orphan", None),
        (1, 2, 1, "assistant", "worse", 1.0),
        *[(1, 2, 1, "assistant", "</s>", 2.0)] * 2,
        (1, 3, 1, "assistant", "unscored", float("nan")),
        (1, None, 2, "user", "no id", 9.0),
        *[
            (2, n, parent, "user", "ring", 1.0)
            for n, parent in ((1, 2), (2, 1), (3, 2), (4, 4))
        ],
    ]
    expected_text = "<s>[ROLE]user[/ROLE]orphan</s>[ROLE]assistant[/ROLE]<\\/s></s>"
    chats = format_paths(select_best_paths(table(spark, MESSAGE_SCHEMA, rows)))
    assert to_tuples(chats.select("*", F.inline("loss_mask")).drop("loss_mask")) == [
        (1, 1, 1.0, expected_text, 52, 57)
    ]


def test_empty_input_returns_no_digests(spark):
    assert to_tuples(chat_digests(table(spark, TURN_SCHEMA, []))) == []
