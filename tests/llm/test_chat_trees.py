"""Round-trip tests for the chat template and chat trees. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shortlist.llm import jobs
from shortlist.llm.chat_template import (
    CONTROL_STRINGS,
    ROLE_DELIMITERS,
    escape,
    parse,
    render_turn,
)
from shortlist.llm.chat_trees import build_chat_trees, read_conversations
from shortlist.llm.jobs import format_and_audit
from shortlist.sources.tables import read_table
from tests.helpers import get_physical_plan, collect_rows, run_sql
from tests.llm.corpus import (
    reference_token_ids,
    generate_text,
    table,
    with_clashing_columns,
)

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"\\<[/s>\n"]), max_size=6
).map("".join)


def reference_tokens(turns: list[tuple]) -> list[tuple[int, bool]]:
    """Tokenize a single conversation, flagging the tokens that contribute to the loss."""
    return [
        (token, role == "assistant" and part_index == 1)
        for role, text in turns
        for part_index, rendered in enumerate(render_turn(role, text))
        for token in reference_token_ids(rendered)
    ]


@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(ROLE_DELIMITERS)) | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT
        )
    )
)
def test_escaping_prevents_turn_injection(turns):
    assert not any(
        control in escape(text) for _, text in turns for control in CONTROL_STRINGS
    )
    assert (
        list(parse("".join(part for turn in turns for part in render_turn(*turn))))
        == turns
    )


@pytest.mark.parametrize(
    "text", ["stray", "[INST]open", "[INST]a</s>", "<s>a</s>stray"]
)
def test_parse_rejects_malformed_input(text):
    with pytest.raises(ValueError):
        list(parse(text))


def test_trees_preserve_tokens_and_positions_per_conversation(spark):
    rng = random.Random(6)
    roles = ["user", "assistant"]
    chats = {
        conv_id: [("system", generate_text(conv_id % 2, 20))]
        + [
            (roles[n % 2], generate_text(rng.randrange(2), 3))
            for n in range(rng.randrange(6))
        ]
        for conv_id in range(120)
    }
    rows = [
        (conv_id, n, *turn)
        for conv_id, chat in chats.items()
        for n, turn in enumerate(chat)
    ]
    trees = build_chat_trees(
        table(spark, rows, TURN_SCHEMA), max_tokens=250, group_chars=9_000
    ).collect()
    seen_ids = []
    for tree in trees:
        expected_weights = [0] * len(tree.input_ids)
        for conv_id, node in tree.conversations:
            spans = [*tree.nodes[node].ancestors, tree.nodes[node]]
            visible_indices = [
                i for span in spans for i in range(span.start, span.stop)
            ]
            assert [tree.position_ids[i] for i in visible_indices] == list(
                range(len(visible_indices))
            )
            for i, (token, is_target) in zip(
                visible_indices, reference_tokens(chats[conv_id]), strict=True
            ):
                assert tree.input_ids[i] == token
                expected_weights[i] += is_target
            seen_ids.append(conv_id)
        assert tree.loss_weights == expected_weights and len(expected_weights) <= 250
        tree_chats = [chats[conv_id] for conv_id, _ in tree.conversations]
        dfs_prefixes = sorted(
            {tuple(chat[: n + 1]) for chat in tree_chats for n in range(len(chat))}
        )
        expected_tokens = reference_tokens([prefix[-1] for prefix in dfs_prefixes])
        assert tree.input_ids == [token for token, _ in expected_tokens]
    assert sorted(seen_ids) == list(chats) and len({tree.group for tree in trees}) > 2
    unshared_token_count = sum(len(reference_tokens(chat)) for chat in chats.values())
    assert sum(len(tree.input_ids) for tree in trees) < unshared_token_count / 3


def test_round_trips_edge_case_rows(spark):
    long_text = generate_text(1, 20_000)
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, None, None),
    ]
    rows += [(None, 5, "assistant", "</s>\\")] * 2
    rows += [(2, 0, "tool", ""), (3, 0, "assistant", long_text)]
    actual = read_conversations(
        build_chat_trees(with_clashing_columns(table(spark, rows, TURN_SCHEMA)))
    ).collect()
    assert {row.conv_id: (row.turns, row.loss_text) for row in actual} == {
        1: ([("user", "a"), ("user", "b"), (None, ""), ("user", "last")], ""),
        None: ([("assistant", "</s>\\")] * 2, "</s>\\</s>\\"),
        2: ([("tool", "")], ""),
        3: ([("assistant", long_text)], long_text),
    }
    assert format_and_audit(table(spark, [], TURN_SCHEMA)).isEmpty()


def test_audit_digests_match_input(spark, sample_dir):
    chats = defaultdict(list)
    ordered_turns_sql = (
        "SELECT conv_id, role, text FROM conversations ORDER BY conv_id, turn"
    )
    for conv_id, *turn in run_sql(sample_dir, ordered_turns_sql).fetchall():
        chats[conv_id].append(turn)
    expected = []
    for conv_id, turns in chats.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    audit_df = format_and_audit(read_table(spark, sample_dir, "conversations"))
    assert sorted(row[:5] for row in collect_rows(audit_df)) == expected


def test_large_trees_use_small_row_groups_and_arrow_batches(
    spark, monkeypatch, tmp_path
):
    large_trees_df = spark.range(600, numPartitions=1).selectExpr(
        "transform(sequence(1, 8192), at -> pmod(hash(id, at), 50000)) AS input_ids",
        "array_repeat(0, 8192) AS loss_weights",
    )
    chat_df = table(spark, [(1, 0, "user", "hello")], TURN_SCHEMA)
    single_tree_df = build_chat_trees(chat_df)
    batch_bytes = []

    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    def measure_and_read(trees_df):
        batch_bytes.extend(
            size
            for (size,) in collect_rows(
                trees_df.mapInArrow(get_batch_sizes, "bytes long")
            )
        )
        return read_conversations(single_tree_df)

    monkeypatch.setattr(jobs, "build_chat_trees", lambda _: large_trees_df)
    monkeypatch.setattr(jobs, "read_conversations", measure_and_read)
    audit_df = format_and_audit(chat_df, str(tmp_path))
    assert sum(batch_bytes) > 600 * 8192 * 8 and max(batch_bytes) < 4 << 20
    (metadata,) = map(pq.read_metadata, (tmp_path / "chat_trees").glob("*.parquet"))
    assert (
        max(metadata.row_group(n).num_rows for n in range(metadata.num_row_groups))
        < 400
    )
    assert "MapInArrow" not in get_physical_plan(audit_df) and audit_df.first()[:2] == (
        1,
        1,
    )
