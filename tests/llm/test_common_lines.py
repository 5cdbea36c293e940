"""Replies that quote lines which very many messages wrote."""

from shopcast.llm.replies import link_replies


def test_a_quotation_finds_its_author_behind_many_others(spark):
    # Made-up messages: all sign with the same line, two early ones also share a second common line.
    rows = [(1, t, "user", "Kind regards" + ("\nSee the plan" if t < 80 else "")) for t in range(200)]
    rows += [
        (1, 200, "user", "> Kind regards\n> See the plan\nyes"),
        (1, 201, "user", "> Kind regards\nno"),
        (1, 1500, "user", "> See the plan\nlate"),
    ]
    linked = link_replies(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r.turn: r.reply_to for r in linked.where("turn >= 200").collect()}
    assert found == {200: 79, 201: 199, 1500: 79}


def test_common_and_rare_lines_count_together(spark):
    # Made-up messages: turn 3 wrote the rare line and one common line, turn 99 only the common ones.
    rows = [(1, t, "user", "Hello\nKind regards") for t in range(100)]
    rows[3] = (1, 3, "user", "Hello\nThe key is red\nIt is small")
    rows.append((1, 100, "user", "> Hello\n> Kind regards\n> The key is red\n> It is small\nthanks"))
    linked = link_replies(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert linked.where("turn = 100").first().reply_to == 3
