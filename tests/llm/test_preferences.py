from strata.llm.preferences import format_pairs

# Made-up chat turns.
CHOSEN = [("user", "Hi"), ("assistant", "Hello"), ("user", None), ("assistant", "Four")]
REJECTED = [("user", "Hi"), ("assistant", "Hello"), ("user", ""), ("assistant", "Five"), ("user", "No")]


def turns(spark, pairs):
    rows = [(p, side, t, role, text) for p, sides in pairs.items() for side, said in sides.items() for t, (role, text) in enumerate(said)]
    return spark.createDataFrame(rows, "pair_id long, side string, turn int, role string, text string")


def parts(rows, pair):
    out = {}
    for r in sorted((r for r in rows if r.pair_id == pair), key=lambda r: (r.turn, r.nth)):
        text, trained = out.get(r.part, ("", ""))
        out[r.part] = text + r.rendered, trained + r.rendered[r.loss_start : r.loss_end]
    return out


def test_common_turns_are_the_prompt(spark):
    table = turns(spark, {1: {"chosen": CHOSEN, "rejected": REJECTED}, 2: {"chosen": CHOSEN, "rejected": CHOSEN}, 3: {"rejected": CHOSEN[:2]}})
    rows = format_pairs(table.union(table)).collect()
    assert parts(rows, 1) == {
        "prompt": ("<|user|>\nHi<|end|>\n<|assistant|>\nHello<|end|>\n<|user|>\n<|end|>\n", ""),
        "chosen": ("<|assistant|>\nFour<|end|>\n", "Four<|end|>\n"),
        "rejected": ("<|assistant|>\nFive<|end|>\n<|user|>\nNo<|end|>\n", "Five<|end|>\n"),
    }
    assert set(parts(rows, 2)) == {"prompt"}
    assert parts(rows, 3) == {"rejected": ("<|user|>\nHi<|end|>\n<|assistant|>\nHello<|end|>\n", "Hello<|end|>\n")}


def test_turns_that_share_a_number_all_stay(spark):
    rows = [(1, side, None, "user", text) for side in ("chosen", "rejected") for text in ("A", "B", "B")] + [(1, "chosen", 0, "assistant", "C")]
    got = format_pairs(spark.createDataFrame(rows, "pair_id long, side string, turn int, role string, text string")).collect()
    assert parts(got, 1) == {"prompt": ("<|user|>\nA<|end|>\n<|user|>\nB<|end|>\n", ""), "chosen": ("<|assistant|>\nC<|end|>\n", "C<|end|>\n")}


def test_odd_rows_and_empty_table(spark):
    odd = spark.createDataFrame([(None, "chosen", None, None, None)], "pair_id long, side string, turn int, role string, text string")
    assert [(r.part, r.rendered) for r in format_pairs(odd).collect()] == [("chosen", "<|user|>\n<|end|>\n")]
    assert format_pairs(odd.limit(0)).count() == 0
