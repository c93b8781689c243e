"""Edge-case rows to append to the sample tables. All rows, including the malformed ones, are synthetic."""

import json

from tests.support import delivery, message, utc

LOAD_TIMESTAMP = utc("2024-02-10 08:00")
LONG_TITLE = " ".join(f"{a}{b}word" for a in "abcdefghijkl" for b in "abcdefghijkl")

EDGE_CASE_ROWS = {
    "feed_staging": [
        *(
            (None, text, LOAD_TIMESTAMP, None)
            for text in (
                None,
                "",
                "{}",
                "[]",
                '"text"',
                '[{"link": "x"}]',
                '{"link": "cut',
            )
        ),
        ("1", '{"link": "trailing"} text', LOAD_TIMESTAMP, "no-scheme.example/feed"),
        delivery("", title="", summary="", source=""),
        delivery(
            "typed",
            title=2024,
            summary=True,
            source={"name": [1, 2]},
            published=20240110,
        ),
        delivery("tie", id="9", title="Good nine", feed_url="https://b.example"),
        delivery("tie", id="10", title="Bad ten", feed_url="https://a.example"),
        delivery("tie", id=None, title="No id"),
        delivery("tie", id="9", title="Good nine again", feed_url="://"),
        *[delivery("copied", title="Good copy")] * 3,
        delivery(
            "moves",
            "2024-01-31 23:59:59.999999",
            published="2024-01-31T23:30:00-05:00",
            title="Good first",
        ),
        delivery(
            "moves",
            "2024-02-01 00:00",
            published="Thu, 1 Feb 2024 00:10:00 +1245",
            title="Bad second",
        ),
        delivery(
            "moves",
            "2024-03-01 00:00",
            published="2024-01-31T23:30:00-05:00",
            title="Good first",
        ),
        delivery("undated", "2024-01-05 10:00", published="30 Feb 2024 10:00:00 GMT"),
        delivery("undated", "2024-03-10 05:45", published=None),
        delivery(
            "clock-change", "2024-03-10 06:00", published="2024-03-10T02:30:00.123456"
        ),
        delivery("before-epoch", published="1969-12-31T23:59:59.9995Z"),
        delivery("letters", title="\u0130yi \u212aelvin GOOD naïve\u00a0bad"),
        delivery("addresses", summary="HTTP://a.b\u2003www ok www.x 1<2"),
        delivery(
            "markup", summary="<p\nclass=x>good &amp; <>bad</p>\t<<<", source="daily "
        ),
        *(
            delivery(f"page?{query}")
            for query in (
                "id=1",
                "utm_a=x&id=1#top",
                "id=1&gclid=y ",
                "id=2&not_utm_a=x",
            )
        ),
        *(
            delivery(f"long-{copy}", title=LONG_TITLE, source=f"Long {copy}")
            for copy in range(3)
        ),
    ],
    "queue_messages": [
        (-index, "odd", utc("2024-04-09 23:59:59"), body)
        for index, body in enumerate(
            [
                message(7, link=None, title=2024),
                message("007"),
                message("1234567890123456789"),
                message(None, published="soon"),
                '{"msg_id": "3", "rss_entry": "no object"}',
                '{"msg_id": "2", "rss_entry": null}',
                '{"rss_entry": [{"link": "listed"}], "msg_id": "2"}',
                '{"rss_entry": "", "msg_id": "2"}',
                '{"msg_id": "1", "rss_entry": {}}',
                f"[{message(1)}]",
                "{'msg_id': 'single quotes'}",
                "",
            ],
            start=1,
        )
    ],
    "landing_files": [
        (
            "raw/odd/mixed.json",
            utc("2024-04-02 00:00"),
            f"[1, null, [], {{}}, {json.dumps(message(1))}, {message(2)}]",
        ),
        ("raw/odd/object.json", utc("2024-04-09 00:00"), message(1)),
        ("raw/odd/two-arrays.json", utc("2024-04-09 01:00"), "[] []"),
    ],
    "article_reviews": [
        (-1, "tie", None, "negative", None),
        (-2, "tie", LOAD_TIMESTAMP, None, " Positive"),
        (-3, "", LOAD_TIMESTAMP, "NEUTRAL", None),
        (-4, None, LOAD_TIMESTAMP, "positive", None),
        (-5, "copied", LOAD_TIMESTAMP, None, None),
    ],
    "watch_terms": [
        ("first  GOOD", "reversed"),
        ("good, first", "pair"),
        ("42", "no letters"),
        ("good", None),
    ],
}
