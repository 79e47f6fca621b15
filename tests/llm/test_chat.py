from sluice.llm.chat import rendered

# Made-up chat logs: 1 and 2 are snapshots of 3; 4 equals 3; 5 only starts alike.
LOGS = {
    1: [("user", "hi")],
    2: [("user", "hi"), ("assistant", "hello")],
    3: [("user", "hi"), ("assistant", "hello"), ("user", None)],
    4: [("user", "hi"), ("assistant", "hello"), ("user", None)],
    5: [("user", "hi"), ("assistant", "hullo")],
    6: [(None, "user")],
    7: [("user", None)],
}


def turns(spark, logs):
    rows = [(c, i, r, t, "x") for c, said in logs.items() for i, (r, t) in enumerate(said)]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, copies string")


def test_snapshots_collapse_into_the_longest_log(spark):
    logs = turns(spark, LOGS)
    rows = {r.conv_id: r for r in rendered(logs.union(logs.limit(4)).repartition(3)).collect()}
    assert sorted(rows) == [3, 5, 6, 7]
    assert rows[3].copies == 2 and rows[3].n_turns == 3
    assert rows[3].text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    assert rows[6].text == "<|im_start|>unknown\nuser<|im_end|>\n"


def test_maximal_conversations_match_brute_force(spark, odd):
    table = spark.read.parquet(f"{odd}/conversations.parquet")
    cut = table.where("turn < 2").selectExpr("conv_id + 1000 as conv_id", "turn", "role", "text")  # snapshots after two turns
    logs = {}
    for r in table.union(cut).where("conv_id is not null").distinct().collect():
        logs.setdefault(r.conv_id, []).append((-1 if r.turn is None else r.turn, r.role, r.text))
    if_plain = {c: [x[1:] for x in sorted(v, key=lambda x: x[0])] for c, v in logs.items() if len({x[0] for x in v}) == len(v)}
    kept = {r.conv_id for r in rendered(table.union(cut)).collect()}
    for c, said in if_plain.items():
        longer = any(o != c and s[: len(said)] == said and (len(s) > len(said) or o < c) for o, s in if_plain.items())
        if longer:
            assert c not in kept
        elif all(len(logs[o]) <= len(said) for o in logs if o not in if_plain):
            assert c in kept
    assert rendered(table.where("false")).count() == 0
