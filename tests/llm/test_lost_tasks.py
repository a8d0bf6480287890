"""Multi-stage operators return the same results when tasks fail and are retried."""

from snapshotlake.llm.near_duplicates import near_duplicate_groups
from snapshotlake.llm.packing import pack_best_fit
from snapshotlake.llm.word_repeats import remove_repeated_words
from tests.llm.corpora import documents, replace_words, generate_text, run_concurrently
from tests.llm.test_packing import count_valid_sequences
from tests.support import collect_sorted
from tests.test_lost_tasks import fail_first_attempt

TEXTS = [
    generate_text(0, 100),
    generate_text(1, 100),
    replace_words(generate_text(0, 100), 60),
    generate_text(2, 100),
]


def test_task_retries_cause_no_row_loss_or_false_duplicates(spark):
    def make_corpus_df(session):
        return fail_first_attempt(documents(session, TEXTS))

    def make_lengths_df(session):
        return make_corpus_df(session).selectExpr("doc_id + 1 AS length")

    jobs = {
        "groups": lambda session: near_duplicate_groups(make_corpus_df(session)),
        "repeats": lambda session: remove_repeated_words(make_corpus_df(session)),
        "packing": lambda session: pack_best_fit(make_lengths_df(session), 5),
    }
    groups, repeats, packing = (
        future.result() for future in run_concurrently(spark, jobs).values()
    )
    assert collect_sorted(groups, "doc_id", "component_id") == [
        (0, 0),
        (1, 1),
        (2, 0),
        (3, 3),
    ]
    duplicate_spans = ((0, 60), (61, 100))
    assert collect_sorted(repeats, "doc_id", "spans") == list(
        enumerate([duplicate_spans, ()] * 2)
    )
    assert packing.num_rows == 4 and count_valid_sequences(packing, 5) == 2
