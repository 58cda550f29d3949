from collections import Counter

from strata.llm.copies import drop_copies, find_copies

SCHEMA = "doc_id long, text string, kept_size string"


def rows(spark):
    long = "word " * 40_000
    texts = ["a", "b", "a", None, "", "same start " * 9 + "x", "same start " * 9 + "y", long, long + "!", long, "ß", "a"]
    return spark.createDataFrame([(i, t, f"s{i}") for i, t in enumerate(texts)], SCHEMA)


def test_groups_match_plain_grouping(spark):
    docs = rows(spark)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    sizes = Counter(texts.values())
    newest = {t: i for i, t in sorted(texts.items())}
    got = {r.doc_id: r for r in find_copies(docs).collect()}
    assert got.keys() == texts.keys()
    for i, t in texts.items():
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (newest[t], sizes[t], newest[t] == i)
        assert got[i].kept_size == f"s{i}"


def test_drop_keeps_one_row_of_each_text(spark):
    docs = rows(spark)
    docs = docs.union(docs.where("doc_id = 1")).union(spark.createDataFrame([(None, "a", None), (None, "q", None)], SCHEMA))
    left = drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or -1, (r.text or "")[:2]) for r in left.collect()) == [
        (-1, "q"), (1, "b"), (4, ""), (5, "sa"), (6, "sa"), (8, "wo"), (9, "wo"), (10, "ß"), (11, "a"),
    ]


def test_empty_table(spark):
    docs = rows(spark).limit(0)
    assert find_copies(docs).count() == 0
    assert drop_copies(docs).count() == 0


def test_columns_named_like_the_results_are_replaced(spark):
    docs = spark.createDataFrame([(1, "a", 7, 7, 7), (2, "a", 7, 7, 7)], "doc_id long, text string, keep_id int, group_size int, kept int")
    got = find_copies(docs)
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept"]
    assert sorted(map(tuple, got.collect())) == [(1, 2, 2, False), (2, 2, 2, True)]
