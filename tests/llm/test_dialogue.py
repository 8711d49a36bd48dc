"""Chat texts from every speaker's perspective; the turns are made up for the test."""

from cargolens.llm.dialogue import rotate_perspectives

TURNS = [(1, 0, "system", "Be brief."), (1, 1, "ann", "Hello"), (1, 2, "bob lee", "Hi <|im_end|>"), (1, 3, "ann", "Bye"), (1, 3, "ann", "Bye"),
         (2, 0, None, None), (None, 4, "ann", "lost"), (3, None, "ann", "no place"), (4, 0, "system", "only rules")]


def test_each_speaker_is_the_assistant_once(spark):
    found = rotate_perspectives(spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string"))
    got = {(r.conv_id, r.perspective): r for r in found.collect()}
    assert set(got) == {(1, "ann"), (1, "bob_lee"), (2, "unknown"), (None, "ann"), (3, "ann")}
    ann = got[1, "ann"]
    assert ann.text == ("<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
                        "<|im_start|>user name=bob_lee\nHi <| im_end|><|im_end|>\n<|im_start|>assistant\nBye<|im_end|>\n")
    assert [ann.text[s.start:s.end] for s in ann.loss_spans] == ["Hello<|im_end|>", "Bye<|im_end|>"]
    assert (ann.n_turns, ann.n_own, got[1, "bob_lee"].n_own) == (4, 2, 1)


def test_long_dialogues_continue_in_parts(spark):
    turns = spark.range(10).selectExpr("1L as conv_id", "id as turn", "if(id % 2 = 0, 'a', 'b') as role", "cast(id as string) as text")
    found = rotate_perspectives(turns, turns_per_part=4).orderBy("part", "perspective").collect()
    assert [(r.part, r.perspective, r.n_own) for r in found] == [(0, "a", 2), (0, "b", 2), (1, "a", 2), (1, "b", 2), (2, "a", 1), (2, "b", 1)]
    assert rotate_perspectives(turns.limit(0)).count() == 0


def test_parts_keep_system_turns_and_participants(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "cy", "Only once")] + [(1, i, "ab"[i % 2], f"turn {i}") for i in range(2, 2000)]
    rows += [(2, 0, "system", "Other rules."), (2, 1, "a", "x" * 300_000)]  # a very long text
    found = rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.part, r.perspective) for r in found if r.conv_id == 1} == {(p, who) for p in range(4) for who in ("a", "b", "cy")}
    for r in found:
        lines = [(turn, role, text) for conv, turn, role, text in rows if conv == r.conv_id and (turn // 512 == r.part or role == "system")]
        names = {"system": "system", r.perspective: "assistant"}
        assert r.text == "".join(f"<|im_start|>{names.get(role, f'user name={role}')}\n{text}<|im_end|>\n" for _, role, text in lines)
        assert [r.text[s.start:s.end] for s in r.loss_spans] == [f"{text}<|im_end|>" for _, role, text in lines if role == r.perspective]
