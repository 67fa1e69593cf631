import random
from collections import Counter

from channelhouse.llm.decontamination import drop_contaminated, find_leaks
from channelhouse.operators import skew
from tests.llm.corpora import make_df, make_edge_case_documents, generate_text
from tests.support.rows import collect_unordered_rows, collect_rows

# These questions are synthetic and do not come from any benchmark.
QUESTION_TEMPLATE = (
    "{a} carries {x} {unit} of flour to the mill and {b} carries {y} {unit} more than {a} does."
    " If {b} spills {x} {unit} on the way, how much flour reaches the mill?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    a="Tova", b="Idris", x=4, y=11, unit="kilograms"
)
SHORT_BENCHMARK_ITEM = "which river runs under nine bridges"


def benchmark(spark, items):
    return make_df(spark, items, ("item_id", "text"))


def test_templates_match_only_with_consistent_slots(spark):
    variant = QUESTION_TEMPLATE.format(
        a="Wen", b="Marisol", x="2.5", y="thirty", unit="pounds"
    )
    cases = {
        f"A puzzle: {BENCHMARK_ITEM} Have fun.": [(1, 1.0, False)],
        BENCHMARK_ITEM.upper().replace(" ", "\n"): [(1, 1.0, False)],
        BENCHMARK_ITEM.lower().replace(".", ""): [(1, 1.0, False)],
        f"so {variant} {SHORT_BENCHMARK_ITEM}?": [(1, 1.0, True), (2, 1.0, False)],
        "Guess which river runs under 12 bridges": [(2, 1.0, True)],
        QUESTION_TEMPLATE.format(a="Wen", b="Wen", x=2, y=3, unit="pounds"): [],
        variant.replace("than Wen", "than Oskar"): [],
        variant.replace("spills 2.5", "spills 9"): [],
        variant.replace("pounds on", "hours on"): [],
        "They ask on the way, how much flour reaches the mill and why.": [],
        "Who is he? Tova carries flour. Idris spills it.": [],
    }
    items = benchmark(
        spark, [(1, BENCHMARK_ITEM), (2, SHORT_BENCHMARK_ITEM), (3, "Who is he?")]
    )
    result = find_leaks(make_df(spark, list(enumerate(cases))), items).orderBy("doc_id")
    assert [row.leaks for row in result.collect()] == list(cases.values())


def test_inconsistent_slot_does_not_mask_preceding_verbatim_match(spark):
    texts = [
        BENCHMARK_ITEM.replace("spills 4", "spills 9"),
        BENCHMARK_ITEM.replace("than Tova", "than Oskar"),
    ]
    result = find_leaks(
        make_df(spark, list(enumerate(texts))), benchmark(spark, [(1, BENCHMARK_ITEM)])
    )
    # Of the item's 32 tokens, all but the changed one match verbatim.
    assert [row.leaks for row in result.collect()] == [[(1, 31 / 32, False)]] * 2


def test_slot_heavy_ngrams_extend_but_do_not_start_matches(spark):
    # These questions are also synthetic.
    format_sort_question = (
        "put all of these numbers in order from the least to the greatest {}".format
    )
    items = [
        (None, "Tom has 3 kg, Ann has 5 kg, Bob has 7 kg. How many kg in all?"),
        (2, format_sort_question("1 2 3 4 5 6 1")),
        (3, " ".join(map(str, range(100, 115)))),
    ]
    variant = "Wen has 4 lb, Eva has 6 lb, Raj has 9 lb. How many lb in all?"
    cases = {
        variant: [(None, 1.0, True)],
        f"a puzzle for you: {variant}": [(None, 1.0, True)],
        variant.replace("Wen", "Raj"): [],
        variant.replace("4 lb", "4 hours"): [],
        variant.removeprefix("Wen has 4 lb, Eva "): [],
        format_sort_question("11 12 13 14 15 16 11"): [(2, 1.0, True)],
        format_sort_question("11 12 13 14 15 16 17"): [(2, 18 / 20, True)],
        " ".join(map(str, range(200, 230))): [],
    }
    result = find_leaks(make_df(spark, list(enumerate(cases))), benchmark(spark, items))
    assert [row.leaks for row in result.orderBy("doc_id").collect()] == list(
        cases.values()
    )


def test_join_matches_brute_force_ngram_search(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(skew, "MAX_LIST_BYTES", 0)
    rng = random.Random(1)
    items = [generate_text(rng, n).split() for n in (6, 10, 20, 40)]
    rows = make_edge_case_documents(3_000)
    for doc_id in range(150):
        item = rng.choice(items)
        excerpts = (
            " ".join(item[rng.randrange(3) * 7 :][: rng.randrange(5, 16)])
            for _ in range(2)
        )
        rows.append((doc_id, f" {generate_text(rng, 3)} ".join(excerpts)))

    def find_expected_leaks(text):
        for item_id, item in enumerate(items):
            ngram_size = min(len(item), 8)
            spans = (
                range(start, start + ngram_size)
                for start in range(len(item) - ngram_size + 1)
            )
            matched_spans = (
                span
                for span in spans
                if f" {' '.join(item[i] for i in span)} " in f" {text} "
            )
            if len(covered := set().union(*matched_spans)) >= min(len(item), 13):
                yield item_id, len(covered) / len(item), False

    result = find_leaks(
        make_df(spark, rows), benchmark(spark, list(enumerate(map(" ".join, items))))
    )
    expected = Counter(
        (doc_id, tuple(find_expected_leaks(text))) for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, tuple(row.leaks)) for row in result.collect()) == expected
    )
    assert 20 < sum(bool(leaks) for _, leaks in expected) < 130


def test_drops_only_contaminated_edge_case_rows(spark):
    clean_rows = make_edge_case_documents()
    contaminated_rows = [
        (None, BENCHMARK_ITEM),
        (9008, BENCHMARK_ITEM),
        (9008, BENCHMARK_ITEM),
        (1, f"{BENCHMARK_ITEM} " * 2_000),
    ]
    documents = make_df(spark, clean_rows + contaminated_rows)
    items = benchmark(
        spark, [(None, BENCHMARK_ITEM), (None, BENCHMARK_ITEM), (1, None), (2, "")]
    )
    decontaminated = drop_contaminated(documents, items)
    assert decontaminated.dtypes == documents.dtypes
    assert collect_unordered_rows(decontaminated, "doc_id", "text") == Counter(
        clean_rows
    )


def test_handles_empty_tables(spark):
    assert collect_rows(
        find_leaks(make_df(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark, []))
    ) == [(1, [])]
    assert (
        find_leaks(make_df(spark, []), benchmark(spark, [(1, BENCHMARK_ITEM)])).count()
        == 0
    )


def test_clean_documents_are_not_shuffled(spark, as_if_large, tmp_path):
    def get_shuffle_write_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorList(True).head().totalShuffleWrite()

    # The clean texts are random characters generated for this test.
    rng = random.Random(1)
    clean_rows = [(doc_id, rng.randbytes(2_000).hex()) for doc_id in range(500)]
    path = str(tmp_path / "documents")
    make_df(
        spark, [*clean_rows, (None, BENCHMARK_ITEM), (None, BENCHMARK_ITEM)]
    ).write.parquet(path)
    documents = spark.read.parquet(path)
    bytes_before = get_shuffle_write_bytes()
    decontaminated = drop_contaminated(
        documents, benchmark(spark, [(1, BENCHMARK_ITEM)])
    )
    assert collect_unordered_rows(decontaminated, "doc_id", "text") == Counter(
        clean_rows
    )
    assert (
        get_shuffle_write_bytes() - bytes_before
        < sum(len(text) for _, text in clean_rows) / 10
    )
