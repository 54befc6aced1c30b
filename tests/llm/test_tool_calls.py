import json

from sendlane.llm.tool_calls import link_tool_calls

PARAMETERS = [("find", "text", "string", True), ("find", "limit", "integer", False)]


def test_calls_are_linked_ordered_and_checked(spark):
    # Made-up conversations with every kind of fault.
    calls = [
        (1, 5, "a", "find", '{"text": "x", "limit": 3}'), (1, 3, "b", "find", '{"text": {"$result": "a"}}'),
        (1, 7, "c", "find", '{"limit": 3}'), (1, 8, "d", "find", '{"text": "x", "limit": "3"}'), (1, 9, "e", "find", '{"text": "x", "n": 1}'),
        (1, 9, "f", "lose", "{}"), (1, 9, "g", "find", "{text"), (1, 9, "h", "find", '{"text": "unanswered"}'), (1, 9, None, None, None),
        (2, 1, "a", "find", '{"text": {"$result": "b"}}'), (2, 2, "b", "find", '{"text": {"$result": "a"}}'),
    ]
    results = [(1, 6, "a", "found"), (1, 4, "b", None), (3, 1, "a", "lost")] + [(1, 20, c, "") for c in "cdefg"]
    linked = link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, arguments string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, text string"),
        spark.createDataFrame(PARAMETERS, "tool string, name string, type string, required boolean"),
    ).collect()
    assert len(linked) == len(calls) + len(results)
    problems = {(r.conv_id, r.call_id): r.problem for r in linked if r.role == "assistant"}
    assert problems == {
        (1, "a"): None, (1, "b"): None, (1, "c"): "missing argument text", (1, "d"): "wrong type of limit", (1, "e"): "unknown argument n",
        (1, "f"): "unknown tool", (1, "g"): "arguments are not a JSON object", (1, "h"): "no result",
        (1, None): "arguments are not a JSON object", (2, "a"): "uses a result that cannot come first", (2, "b"): "uses a result that cannot come first",
    }
    order = [(r.call_id, r.role) for r in sorted((r for r in linked if r.conv_id == 1 and r.call_id in ("a", "b")), key=lambda r: r.step)]
    assert order == [("a", "assistant"), ("a", "tool"), ("b", "assistant"), ("b", "tool")]
    assert [r.problem for r in linked if r.conv_id == 3] == ["no such call"]
    first = next(r for r in linked if r.conv_id == 1 and r.call_id == "a" and r.role == "assistant")
    assert json.loads(json.loads(first.message)["tool_calls"][0]["function"]["arguments"]) == {"limit": 3, "text": "x"}
    assert '{\\"limit\\":3,\\"text\\":\\"x\\"}' in first.message
