"""Generators for small input tables of edge-case values.

All data is synthetic, including the model replies and the deliberately malformed text.
"""

import json
import random
from datetime import date, datetime, timedelta

from orderloom.sources.csv_feed import FEED_HEADER

EDGE_CASE_DATES = [
    *(
        None,
        "",
        " ",
        "pending",
        "30/02/2026",
        "2026-13-01",
        "2026/03/07",
        "2026-03-07 00:00:00",
        "2026-03-07\n",
    ),
    *(
        "\t2026-03-07",
        "0000-01-01",
        "٢٠٢٦-03-07",
        "Foo 07 2026",
        "Mar  7 2026",
        "March 7 2026",
        "03/13/2026",
    ),
    *(
        " 2026-3-7 ",
        "7/3/2026",
        "mAR 7 2026",
        "29/02/2024",
        "0026-03-07",
        "1582-10-10",
        "2026-05-31",
        "01/06/2026",
    ),
]
AREAS = [
    None,
    "",
    " ",
    "Oskerby",
    "OSKERBY",
    " oskerby ",
    "Oskerby\t",
    "Zéphra Cross",
    "ZÉPHRA CROSS",
    "unknown",
]
NAMES = [
    *(
        None,
        "",
        " ",
        "???",
        "!!!",
        "Fig Tree",
        "FIG TREE",
        " fig tree ",
        "Fig Tree\t",
        "Fig Tree\xa0",
        "Fig Tre",
    ),
    *(
        "Fig Tree - Pier",
        "Fig Tree - Mall - East",
        "Fgi Tree",
        "Big Tree",
        "Big Free",
        "Fig Treee",
        "Café Noa",
    ),
    *(
        "CAFÉ NOA",
        "Cafe Noa",
        'The "Best", Ever',
        "back\\slash",
        "द\u093eल घर",
        "द\u093eल घर\u0947",
        "𠮷 Hut",
        "𠮸 Hut",
        "A",
        "B",
        "AB",
    ),
    *("Long " + "tasty " * 300, "Long " + "tasty " * 299 + "pasty", " - only a branch"),
]
AMOUNTS = [
    *(
        None,
        "",
        "₹",
        ".",
        "n/a",
        "NaN",
        "1e3",
        "12d",
        "₹1,250",
        "Rs 340",
        "340/-",
        "1.2.3",
        "340\n",
        "३४०",
    ),
    *(
        "340",
        "₹340",
        "₹ 340",
        "340₹",
        "340.00",
        "0",
        "-0",
        "-0.25",
        "-120",
        "+99.5",
        ".5",
        "7.",
        "100",
        "99999999999",
    ),
]
TIMES = [
    *(
        None,
        "",
        "min",
        "27 mins",
        "27 MIN",
        "00:27",
        "27.0",
        "2147483648",
        "27\t",
        "not tracked",
    ),
    *(
        "27",
        "27min",
        " 45 min ",
        "46",
        "min50",
        "+61",
        "-1",
        "0",
        "0000000000090",
        "2147483647",
        "35",
        "60",
    ),
]
ALIAS_RULES = [
    *(
        ("fig tree", "Fig Tree"),
        (" FIG TREE ", "Other Tree"),
        ("fig tree", "Fig Tree"),
        ("café noa", "Café Noa "),
    ),
    *(
        ("fig tre", "FIG TREE"),
        ("nobody", "Step 1"),
        *((f"step {n}", f"Step {n + 1}") for n in range(1, 7)),
    ),
    *(
        ("into loop", "Ring 1"),
        ("ring 1", "Ring 2"),
        ("ring 2", "Ring 1"),
        ("b", "A"),
        ("!!!", ""),
    ),
]
REPLIES = [
    *(
        "SELECT 1;",
        "",
        "  no idea; ",
        "SELECT 6; ;",
        "SELECT 7; SELECT 8;",
        "Start with this: SELECT 5",
    ),
    "<THINK>x</THINK>",
    *(
        "<think>select x\n</think>\nSELECT 2<think>again</think> FROM orders_clean",
        "<think>select a",
    ),
    *(
        "Here:\n```SQL\nselect 3;;\n```\n```sql\nselect 4\n```",
        "SELECT 9 ``````",
        "```sql\nSELECT 'unclosed fence'",
    ),
    *(
        "éselect 𠮷with _select select_ 1select WITH t",
        "\u2003\xa0select\u2028",
        "selected rows without end",
    ),
    *(
        "SELECT 'a; drop' FROM Orders_Clean",
        "select 'it FROM orders_clean; drop",
        "(SELECT 1) FROM orders_clean_v2",
    ),
    *(
        "WITH t AS (SELECT 1) insert INTO orders_clean",
        "SELECT updated_at FROM éorders_clean",
        "sel'x'ect 1",
    ),
]
MALFORMED_BODIES = [
    *(None, "", "null", "[]", '"text"', "{}", '{"error": "busy"}', "<html>"),
    *('{"response": "cut', '[{"response": "a"}]'),
    *(
        '{"response": "a"} tail',
        '{"response": "a"}{"response": "b"}',
        '{"response": "a"}]',
        "{'response': 'a'}",
    ),
    *(
        '{"response": "a"}, {"_checksum": 1}',
        '{"response": null, "eval_count": 4}',
        '{"choices": [], "usage": 3}',
    ),
    *(
        '{"choices": "none", "usage": {"prompt_tokens": 5}}',
        '{"choices": [7, {"message": {"content": "second"}}]}',
    ),
    *(
        ' {"response": "\\u20b9 \\"x\\"\\n", "_checksum": "mine"}\n',
        '{"choices": [{"message": {"content": null}}]}',
    ),
]
TOKEN_COUNTS = [0, 12, 330, 400, 2**40, -3, None, "330", 3.0, 1.5, True, 2**64, [1]]
FEED_LINES = [
    *(
        ",".join(FEED_HEADER),
        "",
        " ",
        "total: 7 rows",
        ",,,,,,",
        '"","","","","","",""',
    ),
    *("a,b,c,d,e,f", "a,b,c,d,e,f,g,h"),
    *(
        'K1,2026-01-05,C1,North,"Open, quote,100,30',
        'K2,2026-01-05,C1,North,Mid"quote,100,30',
        '"K3"x,b,c,d,e,f,g',
    ),
    *(
        'K4,05/01/2026,C1, north ,"The ""Best"", Ever",₹100,30 min',
        "K5,Jan 5 2026,C2,North,back\\slash,n/a,\\",
    ),
    *(
        "K6,b,c,d,two\nlines,f,g",
        'K7,b,c,d,"return\rinside",f,g',
        '#K8,b,c,d,"""",f, ',
        ' "K9",b,c,d,e,f,g',
    ),
    *(
        ",".join(f'"{column}"' for column in FEED_HEADER),
        'K10,b,c,d,"' + 'long ""word"", ' * 2000 + '",f,g',
    ),
]


def generate_tables(seed=1):
    """Return a mapping of table name to generated rows."""
    rng = random.Random(seed)
    return {
        "orders_raw": generate_raw_orders(rng),
        "restaurant_aliases": [
            (rule_id, *rule, _random_timestamp(rng))
            for rule_id, rule in enumerate(ALIAS_RULES)
        ],
        "order_feed_lines": _generate_feed_lines(rng),
        "typed_orders": _generate_typed_orders(rng),
        "model_calls": model_calls(rng),
        "name_reviews": [
            (
                review_id,
                *rng.choices(NAMES[1:], k=2),
                rng.choice([0, 1, None, 7]),
                _random_timestamp(rng),
            )
            for review_id in range(80)
        ],
        "delivery_areas": [
            ("OSKERBY", "Oskerby"),
            ("ZÉPHRA CROSS", "Zéphra Cross"),
            ("NOWHERE", "Nowhere"),
        ],
        "price_plans": [
            (1, "free", 0.0, 0.0, 80.0),
            (2, "paid", 0.5, 2.0, 0.0),
            (3, "unquoted", 0.5, None, None),
        ],
        "saved_queries": [
            (1, None, None),
            (2, "count", "SELECT count(*) AS n FROM orders_clean"),
        ],
    }


def _random_date(rng):
    return date(2025, 12, 20) + timedelta(days=rng.randrange(190))


def _random_timestamp(rng):
    return datetime.combine(_random_date(rng), datetime.min.time()) + timedelta(
        hours=rng.choice([0, 12, 23])
    )


def _random_customer_id(rng):
    return rng.choice(
        ["guest", rng.choice([None, "", "C1 ", "c1"]), *[f"C{rng.randrange(60)}"] * 2]
    )


def generate_raw_orders(rng, count=600):
    """Generate raw orders with exact and conflicting duplicates, skewed towards one order ID and one customer."""
    rows = []
    for _ in range(count):
        padded_id = rng.choice(["{}"] * 8 + [" {}", "{} ", "{}\t"]).format(
            f"K{rng.randrange(count // 2)}"
        )
        order_id = rng.choice([padded_id] * 12 + [None, "", "hot", "hot"])
        date_text = _random_date(rng).strftime(
            rng.choice(["%Y-%m-%d", "%d/%m/%Y", "%b %d %Y"])
        )
        order_date = rng.choice(
            [date_text, date_text, date_text, "2026-03-07", rng.choice(EDGE_CASE_DATES)]
        )
        fields = [
            order_id,
            order_date,
            _random_customer_id(rng),
            *map(rng.choice, (AREAS, NAMES, AMOUNTS, TIMES)),
        ]
        if rows and rng.random() < 0.25:
            prefix_length = rng.randrange(1, 10)
            fields[:prefix_length] = rng.choice(rows)[:7][:prefix_length]
        rows.append((*fields, _random_timestamp(rng)))
    return rows + rows[:20]


def _generate_feed_lines(rng):
    lines = [
        ("all.csv", line_number, line)
        for line_number, line in enumerate(FEED_LINES, start=1)
    ]
    lines += [
        ("mixed.csv", line_number, rng.choice(FEED_LINES[1:]))
        for line_number in range(5, 40)
    ]
    lines += [
        ("header only.csv", 1, FEED_LINES[0]),
        ("", 1, FEED_LINES[1]),
        ("", 2, FEED_LINES[0]),
    ]
    return [(*line, _random_timestamp(rng)) for line in lines]


def _generate_typed_orders(rng):
    names = [*NAMES, "two\r\nlines", "DADI VEMBOS RASOI", *["Dadi Vembo's Rasoi"] * 10]
    return [
        (
            order_number,
            rng.choice([_random_date(rng)] * 8 + [None, date(26, 3, 7)]),
            _random_customer_id(rng),
            rng.choice([*AREAS, "İsle", "İsle"]),
            rng.choice(names),
            rng.choice([None, 0, -40, 340, 2**31 - 1]),
            rng.choice([None, -1, 45, 46, -(2**31)]),
        )
        for order_number in [*range(-20, 130), 99999, 100000, 2**63 - 1, -(2**63)]
    ]


def model_calls(rng, count=400):
    """Generate model calls covering the sample replies and malformed bodies for each backend, plus duplicate rows."""

    def make_response_body(backend, reply):
        tokens_in, tokens_out = rng.choices(TOKEN_COUNTS, k=2)
        if backend == "ollama":
            return json.dumps(
                {
                    "response": reply,
                    "prompt_eval_count": tokens_in,
                    "eval_count": tokens_out,
                }
            )
        usage = {"prompt_tokens": tokens_in, "completion_tokens": tokens_out}
        return json.dumps(
            {"choices": [{"message": {"content": reply}}], "usage": usage},
            indent=1,
            ensure_ascii=False,
        )

    responses = [
        (backend, body)
        for backend in ("lmstudio", "ollama")
        for body in MALFORMED_BODIES
    ]
    while len(responses) < count:
        backend = rng.choice(["lmstudio", "ollama"] * 5 + ["Ollama"])
        responses.append(
            (
                backend,
                make_response_body(
                    backend.lower(), REPLIES[len(responses) % len(REPLIES)]
                ),
            )
        )
    rows = [
        (
            call_id,
            rng.choice([None, 1, 1, 2, 3]),
            rng.choice(
                [
                    _random_timestamp(rng),
                    datetime(2026, 3, 7, 9),
                    datetime(2026, 3, 7, 10),
                ]
            ),
            *response,
            rng.choice([None, "small", "Small", "large"]),
            rng.choice(
                [
                    None,
                    "",
                    "Why?",
                    " why? ",
                    "WHY?\t",
                    "Où?",
                    "OÙ?",
                    f"Question {call_id}",
                ]
            ),
            rng.choice([None, -1, 100, 100, rng.randrange(5000)]),
            rng.choice([None, None, "", "syntax error"]),
        )
        for call_id, response in enumerate(responses)
    ]
    return rows + rng.choices(rows, k=30)
