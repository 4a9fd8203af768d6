from cardwatch.llm.preferences import format_preferences

# Made-up chat turns.
TURNS = "pair_id long, chosen boolean, turn int, role string, text string, extra int"


def turn(role, text):
    return f"<|im_start|>{role}\n{text}<|im_end|>\n"


def formatted(spark, rows):
    return {r.pair_id: r for r in format_preferences(
        spark.createDataFrame([(*r, 1) for r in rows], TURNS)).collect()}


def test_shared_turns_come_once(spark):
    shared = [(0, "system", "Be brief."), (1, "user", "Hi é😀")]
    rows = [(1, side, *t) for side in (True, False) for t in shared]
    rows += [(1, True, 2, "assistant", "Hello!"), (1, True, 3, "user", "More"), (1, True, 4, "assistant", "Sure"),
             (1, False, 2, "assistant", "What"), (1, False, 2, "assistant", "What")]
    r = formatted(spark, rows)[1]
    assert r.shared_turns == 2
    assert r.prompt == turn("system", "Be brief.") + turn("user", "Hi é😀")
    assert r.chosen == turn("assistant", "Hello!") + turn("user", "More") + turn("assistant", "Sure")
    assert r.rejected == turn("assistant", "What")
    assert [r.chosen[a:b] for a, b in r.chosen_spans] == ["Hello!<|im_end|>", "Sure<|im_end|>"]
    assert [r.rejected[a:b] for a, b in r.rejected_spans] == ["What<|im_end|>"]


def test_odd_conversations(spark):
    rows = [(1, True, 0, "user", "same"), (1, False, 0, "user", "same"),  # equal
            (2, True, 0, "user", None),  # no rejected side
            (3, True, 0, None, "a<|im_end|>b"), (3, False, 0, "assistant", "x"),  # nothing shared
            (4, True, 0, "user", "q"), (4, False, 0, "user", "q"), (4, False, 1, "assistant", "a"),  # one is a prefix
            (None, True, 0, "user", "lost"), (5, None, 0, "user", "lost"), (5, True, None, "user", "lost")]
    found = formatted(spark, rows)
    assert sorted(found) == [1, 2, 3, 4]
    assert (found[1].shared_turns, found[1].prompt, found[1].chosen, found[1].rejected) == (1, turn("user", "same"), "", "")
    assert (found[2].prompt, found[2].chosen, found[2].rejected) == ("", turn("user", ""), "")
    assert (found[3].prompt, found[3].chosen) == ("", turn("user", "a<im_end>b"))
    assert found[3].chosen_spans == []
    assert (found[4].prompt, found[4].chosen, found[4].rejected) == (turn("user", "q"), "", turn("assistant", "a"))
    assert formatted(spark, []) == {}
