"""Small input tables covering edge cases.

All data is synthetic, including the truncated and corrupted payloads.
"""

import json
import random
from itertools import count, cycle

from tests.support import START, time_at, message_rows, record

NAN, INF = float("nan"), float("inf")

_WORDS = "Harbor harbor storm STORM Mayor votes river, river café ゆもゆの 🙂🙂🙂🙂 a of the This".split()
_SEPARATORS = (" ", " ", " ", " ", "  ", "\t", "\n", "\r\n", "\v", "\f", " ")
_USUAL_SOURCES = (
    "news_api",
    "reddit",
    "wikipedia",
    "hackernews",
    "public_dataset",
    "rss",
)
_ODD_SOURCES = (
    *(
        None,
        "",
        " ",
        "007",
        "8",
        "Reddit",
        "news_api ",
        "feeds/atom",
        "a=b",
        "%41",
        "..",
        "é[1]*",
    ),
    *("__HIVE_DEFAULT_PARTITION__", "long" * 80),
)
_ODD_TIMESTAMPS = (
    None,
    NAN,
    INF,
    -INF,
    0.0,
    -0.5,
    -86400.0,
    1e300,
    START * 1000.0,
    -6e10,
    2.5e11,
)
_CELLS = (
    '{"n":"1","m":" -2.5\\r"}',
    '{"n ":"","m":"n/a"}',
    '{"n":1}',
    '{"n":"1","n":"2"}',
    "[]",
)

_MALFORMED_VALUES = (
    *(
        None,
        "",
        " \t\n",
        "not json",
        "null",
        "5",
        '"text"',
        "[]",
        '[{"source":"reddit"}]',
    ),
    '{"source":"reddit","timestamp":1741564800,"title":"cut o',
    '{"source":"reddit","timestamp":1741564800',
    '{"source":"reddit","timestamp":"1741564800","title":}',
    '{"source":"reddit","timestamp":1741564800,"content":{"a":[1,',
)
_UNUSUAL_VALUES = (
    "{}",
    '{"Source":"reddit","Timestamp":1741564800}',
    ' \n{ "timestamp" : 1741564801 , "source" : "\\u0072eddit", "title":"Long title","content":""}',
    '{"source":"reddit","title":"Text after","content":"body","timestamp":1741564802} and more',
    '{"source":"rss","timestamp":1741564803}{"source":"second"}',
    '{"source":"news_api","title":"Quoted time","timestamp":"1741564804"}',
    '{"source":"news_api","title":"Quoted","timestamp":1741564805,"producer_timestamp":"NaN"}',
    '{"source":"news_api","timestamp":[1],"producer_timestamp":{"a":1},"title":"Wrong types"}',
    '{"source":"news_api","timestamp":true,"extra":{"source":"nested"},"more":null}',
    '{"source":7,"title":12345,"content":true,"dataset_url":[1, "a b"],"timestamp":1741564806}',
    '{"source":"public_dataset","timestamp":1.741564807E9,"content":{"z": "\\u00e9", "a": "x y"}}',
    '{"source":"public_dataset","timestamp":1741564808,'
    '"content":{"face": "\\ud83d\\ude42 \\\\uD8"}}',
    '{"source":"wikipedia","title":"spelled \\\\uD83D out","timestamp":1741564809}',
)


def _random_text(rng: random.Random, max_words: int) -> str | None:
    if rng.random() < 0.15:
        return rng.choice((None, "", " ", "  padded  "))
    parts = (
        rng.choice(_WORDS) + rng.choice(_SEPARATORS)
        for _ in range(rng.randint(1, max_words))
    )
    return "".join(parts)[:-1]


def make_wire_records(seed: int, size: int = 400) -> list[dict]:
    """Generate three days of records with recurring stories, duplicates and boundary timestamps."""
    rng = random.Random(seed)
    titles = ["Pinned post of the week"] * 8 + [_random_text(rng, 5) for _ in range(30)]
    contents = [_random_text(rng, 12) for _ in range(40)]
    records = []
    for _ in range(size):
        source = rng.choice(_USUAL_SOURCES if rng.random() < 0.85 else _ODD_SOURCES)
        seconds = rng.choice((0, 0, 0, 86400, 172800)) + rng.randrange(48) * 150
        row = record(seconds + rng.choice((0, 0, 0.25, -0.25)), source=source)
        row["producer_timestamp"] = rng.choice(
            (None, START + seconds + 1.5, START + 9e4)
        )
        if source == "public_dataset":
            row |= {
                "dataset_url": rng.choice((None, "a.csv")),
                "content": rng.choice(_CELLS),
            }
        else:
            row |= {"title": rng.choice(titles), "content": rng.choice(contents)}
        records.append(row)
    for timestamp, row in zip(_ODD_TIMESTAMPS, records):
        records += [
            {**row, "timestamp": timestamp},
            {**row, "producer_timestamp": timestamp},
        ]
    records += [
        record(5, source=source, title="Tagged oddly") for source in _ODD_SOURCES
    ]
    overlapping_titles = (f"Alpha{n // 2} Alpha{n // 2 + 1} {n}" for n in range(9))
    records += [record(9, source="rss", title=title) for title in overlapping_titles]
    return records + rng.sample(records, 20)


def _make_messages() -> list[tuple]:
    rng = random.Random(2)
    records = make_wire_records(seed=1) + make_wire_records(seed=0)[:30]
    values = [json.dumps(row, ensure_ascii=rng.random() < 0.5) for row in records]
    values += [*_MALFORMED_VALUES, *_UNUSUAL_VALUES]
    rng.shuffle(values)
    return message_rows(values)


def _listing_payloads(source: str) -> list[str | None]:
    content_key = {
        "news_api": "description",
        "reddit": "selftext",
        "wikipedia": "comment",
    }[source]

    def make_item(**fields) -> dict:
        fields = {
            content_key if key == "content" else key: value
            for key, value in fields.items()
        }
        return {"data": fields} if source == "reddit" else fields

    def make_listing(items) -> dict:
        if source == "news_api":
            return {"articles": items}
        if source == "reddit":
            return {"data": {"children": items}}
        return {"query": {"recentchanges": items}}

    valid_item = make_item(title="Harbor storm", content="Some text", user="ann")
    edge_case_items = [
        make_item(title=None, content=None, user=None),
        make_item(title=404, content=False, user="bob"),
        make_item(
            title={"z": "🙂", "a": [1, None]},
            content=['é " \\ \n'],
            extra={"title": "no"},
        ),
        make_item(title="Harbor storm", content="", user="bob"),
        valid_item,
        valid_item,
    ]
    invalid_items = [
        None,
        5,
        "text",
        json.dumps(valid_item),
        [valid_item],
        {},
        make_item(content="x"),
        {"data": None},
    ]
    documents = [
        *(
            make_listing(items)
            for items in (
                [valid_item],
                edge_case_items,
                [],
                None,
                {},
                "[]",
                [valid_item] * 60,
            )
        ),
        *(make_listing([valid_item, item, *edge_case_items]) for item in invalid_items),
        make_listing([valid_item, make_item(title="No content")]),
        make_listing([None]),
        *(
            {},
            {"data": {}, "query": {}},
            {"data": None, "query": None},
            {"data": [], "query": 5},
        ),
        *([make_listing([valid_item])], [], None, 5, "text"),
    ]
    payload = json.dumps(make_listing([valid_item]))
    malformed = [
        None,
        "",
        "<html>busy</html>",
        payload[:-1],
        payload[:25],
        payload + " x",
        payload + payload,
    ]
    return [*map(json.dumps, documents), f" \n{payload}\n", *malformed]


def _story_lists() -> list[str | None]:
    id_lists = [[1, 2, 3], [3, 1, 3, 4], [], [9], [2, 5], [2, 6], [2, 7], [8, 1]]
    id_lists += [list(range(40, 0, -1)), list(range(10, 30)) + [5]]
    id_lists += [[1, None], [1, "2"], [1, 2.5], [[1]], {"ids": [1]}, None]
    return [*map(json.dumps, id_lists), "[1, 2", "[1] x", "", None]


def _make_lookups(fetch_id: int, lookup_ids: count) -> list[tuple]:
    """Build story lookups: IDs 5-7 invalidate a list, 4 and 9 are skipped, 8 succeeds on retry."""
    story = json.dumps({"title": f"Story {fetch_id % 3}", "text": "Body"})
    edge_case_story = '{"title":null,"text":[1, "\\ud83d\\ude42"]}'
    attempts = [(1, 200, story), (2, 200, "{}"), (3, 200, edge_case_story)]
    attempts += [
        (4, 404, story),
        (5, None, None),
        (6, 200, "null"),
        (7, 200, story[:-3]),
    ]
    attempts += [
        (8, None, None),
        (8, 200, story),
        *((n, 200, story) for n in range(10, 41)),
    ]
    return [
        (next(lookup_ids), fetch_id, item_id, START + item_id / 4, *response)
        for item_id, *response in attempts
    ]


def _make_landing_tables() -> dict[str, list]:
    rng = random.Random(3)
    source_types = ("news_api", "reddit", "wikipedia", "hackernews", "rss", "News_API")
    requests = []
    for source in (*source_types, "unregistered"):
        payload_format = source if source in source_types[:3] else "news_api"
        payloads = (
            _story_lists()
            if source == "hackernews"
            else _listing_payloads(payload_format)
        )
        http_ok_payloads = payloads if source in source_types[:4] else payloads[:2]
        requests += [(source, 200, payload) for payload in http_ok_payloads]
        requests += [
            (source, status, payloads[0]) for status in (None, 204, 399, 400, 599, 600)
        ]
    rng.shuffle(requests)

    # Cycles 30 and 31 have responses but no poll_cycles row; cycle 40 has a row but no API responses.
    responses = [
        (
            fetch_id,
            rng.randrange(32),
            f"https://{source}.example",
            START + fetch_id // 3 * 20,
            *response,
        )
        for fetch_id, (source, *response) in enumerate(requests)
    ]
    lookup_ids = count()
    lookups = [
        row
        for r in responses
        if "hackernews" in r[2]
        for row in _make_lookups(r[0], lookup_ids)
    ]
    start_offsets = cycle((0, 60, 60, 180.5, 300.5, 86399.5, 86400))
    cycles = [
        (n, n % 3, time_at(next(start_offsets)), NAN if n == 7 else START + n)
        for n in (*range(30), 40)
    ]

    csv_bodies = [
        'a,b,c\n1,2,3\n4,5\n"x,y",6\n7,,\n\n1,2,3\n1,2,3,4\n\n',
        "a,b\r\n1,2\r\n3,4\r\n",
        "b,a,b\n1,2,3",
        "only\n1\n\n2",
        ' \x1c a, b \n"é",\\🙂\t\x01　\n',
        "n,m\n" + "\n".join(f"{n},{n % 7}" for n in range(70)),
        *("header,only", "", " \n ", None),
    ]
    csv_responses = [(200, body) for body in csv_bodies * 4] + [
        (status, csv_bodies[0]) for status in (None, 404)
    ]
    rng.shuffle(csv_responses)
    files = [
        (i, rng.choice((*range(32), 40)), f"{i % 2}.csv", START + i // 4, *response)
        for i, response in enumerate(csv_responses)
    ]
    return {
        "poll_cycles": cycles,
        "feed_endpoints": [
            (f"https://{source}.example", source) for source in source_types
        ],
        "api_responses": responses + responses[::5],
        "story_items": lookups + lookups[::7],
        "dataset_files": files + files[::4],
    }


def tables() -> dict[str, list]:
    """Return the rows of every input table, keyed by table name."""
    lines = [None, "", " ", "   ", "a b", "a b", " a  B  ", "a\tb \r", "é é ,"]
    stop_words = [None, "", " STORM ", "storm", "river", "\tvotes"]
    return {
        "feed_messages": _make_messages(),
        "feed_records": [
            {"record_id": record_id, "processing_timestamp": START + record_id, **row}
            for record_id, row in enumerate(make_wire_records(seed=0))
        ],
        "text_lines": [(i, f"{i % 2}.txt", line) for i, line in enumerate(lines)],
        "stop_words": [(word, name) for word in stop_words for name in ("one", "two")],
        **_make_landing_tables(),
    }
