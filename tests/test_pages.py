"""Award pages: table discovery, voting-table choice, lenient numbers and name lookup."""

import datetime as dt

from courtside.plans import ballots

# A made-up award page: a decoy table, the voting table inside an HTML comment
# (as some pages ship it), and a visible voting table on a second page.
COMMENTED_PAGE = """
<html><body>
<table id="other"><tr><th>Rank</th><th>Team</th></tr><tr><td>1</td><td>Xs</td></tr></table>
<div><!--
<table id="mvp">
<tr><th colspan="2"></th><th colspan="2">Voting</th></tr>
<tr><th>Rank</th><th>Player</th><th>First</th><th>Pts Won</th></tr>
<tr><td>1</td><td>Ann  Example</td><td>10</td><td>1,210</td></tr>
<tr><td>2</td><td>Bo Sample</td><td></td><td>400*</td></tr>
<tr><td>3</td><td>Nobody Known</td><td>1</td><td>12</td></tr>
</table>
--></div></body></html>
"""

VISIBLE_PAGE = """
<table><tr><th></th><th>Voting</th><th></th></tr>
<tr><th>Player</th><th>Pts Won</th><th>First</th></tr>
<tr><td>Bo Sample</td><td>900</td><td>5</td></tr></table>
"""


def _pages(spark):
    t = dt.datetime
    rows = [
        (1, 7, "2019-20", "u1", t(2020, 6, 1), 200, COMMENTED_PAGE),
        (2, 7, "2020-21", "u2", t(2021, 6, 1), 200, VISIBLE_PAGE),
        # An older fetch of the same season and a failed newer one: neither counts.
        (3, 7, "2020-21", "u3", t(2021, 5, 1), 200, COMMENTED_PAGE),
        (4, 7, "2020-21", "u4", t(2021, 7, 1), 500, None),
    ]
    return spark.createDataFrame(rows, "page_id bigint, league_id bigint, season string, "
                                       "url string, fetched_at timestamp, http_status int, html string")


def _directory(spark):
    return spark.createDataFrame(
        [(11, "Ann  Example", 7, 1), (11, "Ann Example", 7, 1), (12, "Bo Sample", 7, 2)],
        "id bigint, full_name string, league_id bigint, position bigint")


def test_tables_found_in_comments_and_visible(spark):
    tables = {(r.page_id, r.comment_no, r.table_no): r for r in
              ballots.page_tables(_pages(spark)).collect()}
    assert (1, 0, 1) in tables and tables[(1, 0, 1)].table_id == "other"
    voting = [r for k, r in tables.items() if k[0] == 1 and r.table_id == "mvp"][0]
    assert voting.comment_no >= 1
    assert list(voting.headers) == ["Rank", "Player", "Voting First", "Voting Pts Won"]
    assert voting.n_rows == 3


def test_voting_table_choice_and_lenient_numbers(spark):
    sel = {r.page_id: r for r in ballots.select_ballot_table(_pages(spark)).collect()}
    assert sel[1].source == "comment" and sel[2].source == "visible"
    assert (sel[2].player_col, sel[2].pts_col, sel[2].first_col) == (1, 2, 3)
    raw = {(r.page_id, r.row_no): r for r in ballots.raw_ballot_rows(_pages(spark)).collect()}
    assert (raw[(1, 1)].vote_points, raw[(1, 1)].vote_first) == (1210, 10)
    # "400*" is not a number and an empty cell is missing: both read as 0.
    assert (raw[(1, 2)].vote_points, raw[(1, 2)].vote_first) == (0, 0)


def test_counted_fetch_and_exact_lookup(spark):
    got = sorted(tuple(r) for r in
                 ballots.ballots_from_pages(_pages(spark), _directory(spark)).collect())
    assert got == [(7, "2019-20", 11, 1210, 10), (7, "2019-20", 12, 0, 0),
                   (7, "2020-21", 12, 900, 5)]
