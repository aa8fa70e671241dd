"""A small edge-case dataset. All test data, including the malformed text, is synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table
from tillhouse.pos.tables import (
    CALENDAR,
    DAY_SEGMENTS,
    HUB,
    ITEM_CODES,
    OFFER_LIST,
    OWNERS,
)
from tillhouse.shop.tables import BIDS, ITEMS, ORDERS, PRODUCTS
from tillhouse.sources.documents import DOCUMENTS
from tillhouse.sources.events import EVENTS
from tillhouse.sources.lines import FEED_LINES, LOOKUP_LINES, WholeFiles
from tillhouse.sources.messages import MESSAGE_LOG

NAN, INF = float("nan"), float("inf")

# The last four sort differently by code point than by UTF-16 code unit or after normalisation.
TEXT_VALUES = [
    None,
    "",
    " ",
    "a",
    "a ",
    "A",
    "NULL",
    'q"q',
    '"',
    "a,b",
    "a|b",
    "a\tb",
    "a\nb",
    "a\r\nb",
]
TEXT_VALUES += ["\\", "#", "é", "e\u0301", "\uff3a", "\U0001f600"]
INTEGER_STRINGS = [
    "1",
    "7",
    " 12 ",
    "007",
    "0",
    "-0",
    "-1",
    "90000",
    None,
    "",
    "1.0",
    "+5",
    "1e3",
    "5\n",
]
INTEGER_STRINGS += ["\t5", "\u0665", "1" * 13, "1" * 19]
AMOUNT_STRINGS = [
    "0.1",
    "0.2",
    "12.30",
    " 7 ",
    "-3.5",
    "999999999999.99",
    None,
    "",
    "1,50",
    "1.234",
    ".5",
]
AMOUNT_STRINGS += ["5.", "NaN", "1" * 13]
DOUBLE_VALUES = [
    0.1,
    0.2,
    1.005,
    2.675,
    -0.125,
    0.0,
    500.0,
    500.0,
    1000.0,
    None,
    NAN,
    INF,
    -INF,
]

PERSON_JSON_SAMPLES = [
    '{"first":"A","last":"B","address":{"line1":"1 x","city":"mumbai","state":"s","zip":400}}',
    ' {\r\n"address": {"city": "mum\\u0062ai", "line2": "two\\nlines, 100%s"},\r\n"first": true}\t',
    '{"first":null,"last":"","address":{"city":"mumbai","zip":1.5}}',
    '{"first":"{looks} nested>","address":{"city":"mumbai"}}',
    '{"first":"A","address":{"city":"Mumbai"}}',
    '{"first":"A","address":{"city":"mumbai "}}',
    '{"first":"A","address":null}',
    '{"first":"A","address":{}}',
    "{}",
    '{"first":"A","address":"mumbai"}',
    '{"first":"A","address":"{\\"city\\":\\"mumbai\\"}"}',
    '{"first":"A","address":[{"city":"mumbai"}]}',
    '{"first":["A"],"last":{"x":1},"address":{"city":"mumbai"}}',
    '{"address":{"city":"mumbai","zip":[]}}',
    '{"First":"A","address":{"city":"mumbai"}}',
    '{"nick":null,"address":{"city":"mumbai"}}',
    '{"address":{"city":"mumbai","country":"x"}}',
    '{"first":"raw\nbreak","address":{"city":"mumbai"}}',
    '{"address":{"city":"mumbai"}} trailing',
    '{"address":{"city":"mumbai"}}{"first":"B"}',
    '{"address":{"city":"mumbai"}},1',
    '{"address":{"city":"mumbai"}},1] x',
    '[{"address":{"city":"mumbai"}}]',
    "{'first':'A'}",
    '{"first":"A"',
    "null",
    "7",
    "  ",
    "",
]

FEED_SAMPLES = {
    "cars": [
        "ford\tt\t20\t4\t100\t90\t2001\t12.5\t70\tAmerican",
        "ford\tt\t\t 4 \t100\t90\t2000\t12\t70\tAmerican",
        "\tt\tx\t4\t100\t90\t-7\t-1\t70\tAmerican",
        "\tt\tx\t4\t100\t90\t0\t1\t70\tAmerican",
        "ford\tt\t20\t4\t100\t90\t2000\t12.5\t70\t",
        "ford\tt\t20\t4\t100\t90\t2000\t12.5\t70\tAmerican\r",
        "ford\tt\t20\t4\t100\t?\t2000\t12.5\t70\tAmerican",
        "ford\tt\t20\t4\t100\t90\t2000\t12.\t70\tAmerican",
        "ford\tt\t20\t4\t100\t90\t2000\t12.5\t70\tAmerican\t",
    ],
    "event_json": [
        '  {"event":"A","timestamp":"2024-03-10 02:30:00","x":[1]} ',
        '{"event":7,"timestamp":"2024-02-29 23:59:59"}',
        '{"event":{"a":1},"timestamp":"2023-02-29 10:00:00"}',
        '{"event":" B ","timestamp":"2024-01-01 24:00:00"}',
        '{"event":false,"timestamp":"2024-01-01 23:59:60"}',
        '{"timestamp":"2024-1-01 10:00:00"}',
        '{"timestamp":"2024-01-01T10:00:00"}',
        '{"timestamp":"2024-01-01 10:00:00\\n"}',
        '{"timestamp":"1582-10-10 10:00:00"}',
        '{"event":"A"} x',
        '{"event":"A","timestamp":"2024-03-01 10:00:00","x":{"k":1,"k":2}}',
        '{"event":{"k":1,"k":2},"x":1,"x":2,"timestamp":"2024-03-01 10:00:00"}',
        '{"event":"A","x":1,"x":2},{"_seal":"1"}',
        '{"event":"A","x":1,"x":NaN1}',
        '[{"event":"A"}]',
        "\t",
    ],
    "payments": [
        "transactionId,customerId,itemId,amountPaid",
        "1,1,1,0.1",
        "2, 01 ,x,0.2",
        "3,2,1,-5",
        "4,,1, 10.5 ",
        "5,-3,1,9",
        "6,2,1,100",
        '7,1,1,"1,204.50"',
        '"8","a""b", c ,""',
        "9,1,1,5,extra",
        "10,1",
        "#11,1,1,1.234",
        ",,,",
    ],
    "payments_json": [
        '{"customerId":1,"itemName":"b","amountPaid":0.1}',
        '{"customerId":"2","itemName":"\\uff3a","amountPaid":0.2}',
        '{"customerId":3.0,"itemName":"\\ud83d\\ude00","amountPaid":"7"}',
        '{"customerId":-4,"itemName":5,"amountPaid":1e2}',
        '{"customerId":true,"itemName":"","amountPaid":true}',
        '{"customerId":99999999999999999999,"amountPaid":-3}',
        "{}",
        '[{"customerId":1}]',
        '{"customerId":1}}',
        '{"customerId":5,"x":[{"k":1,"k":2}],"itemName":7,"amountPaid":5}',
    ],
    "people": [
        "a,b,13",
        "a,b, 19 ",
        "a ,b,26",
        ",,0",
        "c,d,99",
        "e,f,100",
        "e,f,-1",
        "a,b",
        "a,b,1,",
    ],
    "person_base": [
        "1, a, x",
        "001, b",
        "2",
        "3,",
        " 4 , \U0001f600, x",
        "4, \uff3a",
        "5, a\nb",
    ],
    "person_delta": [
        "1, a, x",
        "1, c, x",
        "2",
        "3, ,",
        "4, z",
        "4, z",
        "-6, n",
        "7, n",
        "x, y",
    ],
    "person_json": PERSON_JSON_SAMPLES,
    "products": [
        "1,2,n,d,3.5,u",
        ' 1 ,2,"n",,3,',
        '1,2,"a,b",d,3,u',
        "1,2,n,d,3",
        "x,2,n,d,3,u",
    ],
    "quotes": [
        "A,01-Jan-2024,1,99.9,1,1,1001",
        "A,,x,100,x,x,1000",
        "A ,d,1,5,1,1, 2000 ",
        "B|C,d,1,x,1,1,5000",
        ",d,1,-1,1,1,5000",
        "D,d,1,1,1,1,5000",
        "E,d,1,1,1,1,5000",
        "A,d,1,500,1,1,5000,",
    ],
    "signups": [
        "eve,eve@example.com,1710037800",
        "eve,other@example.com, 0 ",
        "Eve,eve@example.com,-1",
        "eve,eve@example.com",
        ",,43200,x",
        "bob,b@example.com,1710037800000",
        "bob,b@example.com,-9999999999",
        "eve",
    ],
    "staff": [
        "100|HARI|a|7001|1|",
        " 0100 |HARI |a|7000|2",
        "100|hari||-5|0|x|y",
        "2||b|9000|1",
        "3|HARIS|b|1|1",
        "4|n|b|1",
        "5|n|b|1|1x",
    ],
}

SIDE_FILE_SAMPLES = {
    "code_values.psv": [
        "840-AREA-a | 01",
        " 840 - AREA - A |02",
        "840-AREA-NULL|03",
        "840-AREA-É|04",
        "840-DELIVERY-é|05",
        "840-TENDER-a|0-6",
        "901-TENDER-null|07",
        "901-KIND--x--y-|08",
        "840-area-a|09",
        "840-AREA-a|b|10",
        "840-AREA- |11",
        "840-AREA|1-2",
        "840-AREA-a| ",
        "",
    ],
    "companies.psv": [
        "A|name|sale|cap|shares|year|sector|industry",
        '"A"|"x | ""y"""|1|1|1|1|"Power | ""Water"""|i',
        "A|x|1|1|1|1|",
        '"B|C"|x|1|1|1|1|s',
        '""|x|1|1|1|1|s',
        'D|"a|b|c|d|e|f"',
        "E|x|1|1|1|1",
        "",
    ],
    "stop_words.txt": ["the a ", "", "the"],
    "baseline_text.txt": ["a a  b", "   ", "#x"],
    "blocked_users.csv": [
        "eve,eve@example.com",
        "eve,eve@example.com,again",
        ",",
        "bob",
        "",
    ],
}

SAMPLE_LINES = [
    "",
    " ",
    "a",
    " a  b  ",
    "the  que",
    "with\ttab",
    "a\r",
    "e\u0301\U0001f600\U0001f600 a",
]
PAYLOADS = {
    "words": [None, *SAMPLE_LINES, "a\nb"],
    "statuses": [None, "", "# #a #a", "#A x#b  #\uff3a #\U0001f600", "COUPON queue"]
    + ["coupons\tqueue", " ".join(f"#t{i}" for i in range(12))],
    "staff": [None, "", "1|a|5", " 01 || 6 |x", "1|b\r\nc|7", "2|a|x", "2|a", "3|c|-1"],
    "weblog": [None, "", "no terrors\n", "Error", "error"]
    + [
        f'{client} - u [t] "GET /" {suffix}'
        for client in ("a", "b\n")
        for suffix in ("200 -", "200 7 x")
    ]
    + [
        'a - - [t] "r" 404 12',
        'a - - [t] "r" 200 7\n',
        'a - - [t] "" 200 7',
        'a - - [t] "r" 20 7',
    ],
}

# Falls in New York's DST gap, so a round trip through the session time zone would shift it.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 0)


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Write each table as a directory of two Parquet files, sampling from the values above."""
    rng = random.Random(seed)

    def sample_rows(
        n_rows: int, id_start: tuple[str, int] | None = None, **choices: list
    ) -> list[dict]:
        rows = [
            {name: rng.choice(choices[name]) for name in choices} for _ in range(n_rows)
        ]
        if id_start:
            for row_id, row in enumerate(rows, id_start[1]):
                row[id_start[0]] = row_id
        return rows

    def make_timestamps(*offsets: float) -> list[datetime]:
        return [DST_GAP_TIMESTAMP + timedelta(seconds=offset) for offset in offsets]

    hub_rows = sample_rows(
        500,
        terr_cd=["840"] * 8 + ["901", "902", "903", "0840", " 840", "", None],
        pos_busn_dt=["2024-02-29"] * 4 + ["2024-03-01", "a/b", "", None],
        pos_evnt_typ_cd=["TRX_Sale"] * 8 + ["trx_sale", None],
        pos_itm_line_seq_nu=["1"] * 6 + ["2", "01", "", None],
        ord_digl_offr_appd_fl=["1", "1", "0", None],
        dypt_id_nu=["1", "2", "9", None],
        gbal_lcat_id_nu=["1", "1", " 01", "2", "3", "r1", "", None],
        cust_offr_digl_offr_id=["5", "5", "", None],
        sld_menu_itm_id=["7", " 07", "8", "9"] * 3 + TEXT_VALUES,
        last_isrt_ts=["2024-03-01 02:00:00", "2024-03-03 02:00:00", None],
        last_updt_ts=[None, None, "", "2024-03-02 02:00:00", " a\r"],
        **dict.fromkeys(
            """posbusndt pos_itm_lvl_nu pos_ord_key_id cust_id pos_itm_sds
            pos_area_typ_shrt_ds pos_prd_dlvr_meth_cd t1_pos_pymt_meth_ds_tx
            t5_pos_pymt_meth_ds_tx""".split(),
            TEXT_VALUES,
        ),
        **dict.fromkeys(
            """lgcy_lcl_rfr_def_cd pos_itm_tot_qt pos_tot_itm_qt tot_ord_tm_sc_qt
            untl_srv_sc_qt""".split(),
            INTEGER_STRINGS,
        ),
        **dict.fromkeys(
            """pos_tot_net_trn_am pos_tot_tax_am pos_itm_net_tot_am t1_pos_tend_am
            t5_pos_tend_am pos_tot_grss_trn_am pos_prmo_disc_am""".split(),
            AMOUNT_STRINGS,
        ),
    )
    feed_lines = [
        (f"{feed}/{name}", line_no, feed, date(2024, 3, day), line)
        for feed, lines in FEED_SAMPLES.items()
        for name, day in [("z", 11), ("\uff3a", 12), ("\U0001f600", 12), ("a", 14)]
        for line_no, line in enumerate(
            rng.sample([*lines, "", "  "], len(lines) + 2), start=1
        )
    ]
    feed_lines.append(
        ("person_delta/junk", 1, "person_delta", date(2024, 3, 13), "no id")
    )
    messages = [
        message
        for topic, payloads in PAYLOADS.items()
        for message in sample_rows(
            60,
            ("offset_no", 0),
            topic=[topic],
            partition_no=[0, 1],
            sent_ts=[None, datetime(1969, 12, 31, 23, 59, 58, 500_000)]
            + make_timestamps(-0.001, 0, 1.999, 2, 9.999, 10, 59, 598, 600, 1810),
            arrived_ts=make_timestamps(-0.001, 0, 4.999, 5, 31),
            payload=payloads,
        )
    ]
    bids = sample_rows(
        40,
        auctionid=[1, 2**40, None],
        bid=DOUBLE_VALUES,
        bidtime=[0.5, 1e-7, NAN],
        bidder=TEXT_VALUES,
        bidderrate=[None],
        openbid=[1, -1],
        price=[100, 101, None],
        item=["x", "x ", "7", "", None],
    )
    start_ts = datetime(1970, 1, 1) + timedelta(milliseconds=328896854000)
    tables = {
        HUB: hub_rows + hub_rows[:20],
        OFFER_LIST: sample_rows(
            30,
            terr_cd=["840", "840", "901", None],
            pos_rest_id=INTEGER_STRINGS,
            eff_strt_dt=[None, "2024-02-29", "2024-03-01"],
            eff_end_dt=[None, "2024-02-29", ""],
        ),
        OWNERS: [(1, "FRANCHISE"), (2, "COMPANY"), (3, "franchise"), (4, None)],
        ITEM_CODES: [
            ("840", 7, "A"),
            ("840", 7, "a"),
            ("840", 8, "a"),
            ("840", 9, None),
        ]
        + [("901", 7, "007"), ("901", 7, "007"), (None, 8, "x"), ("840", None, "y")],
        DAY_SEGMENTS: [("1", "Morning", "1"), ("2", None, "0")],
        CALENDAR: [{"cal_dt": "2024-02-29", "dy_of_cal_wk_ds": "Thursday"}],
        ORDERS: sample_rows(
            60,
            ("order_id", 970),
            order_date=[
                "2024-01-01 00:00:00.0",
                "2024-01-02 00:00:00.0",
                "a|b\n",
                "",
                None,
            ],
            customer_id=[1, 2, 2**62, None],
            order_status=[
                "COMPLETE",
                "COMPLETE",
                "COMPLETE ",
                "AUTO_CANCELED",
                "CANCELED",
            ]
            + ["CANCELLED", "PENDING_X", "pending", "", None],
        ),
        ITEMS: sample_rows(
            250,
            ("item_id", 1),
            order_id=[None, -5, *range(980, 1040)],
            product_id=[None, *range(-5, 25)],
            quantity=[1, None],
            subtotal=DOUBLE_VALUES,
            unit_price=DOUBLE_VALUES,
        ),
        PRODUCTS: sample_rows(
            60,
            ("product_id", -3),
            category_id=[1, 2, 2, 2, 5, 6, None],
            product_name=TEXT_VALUES,
            product_description=[*TEXT_VALUES, "long " * 10_000],
            price=DOUBLE_VALUES,
            image_url=TEXT_VALUES,
        ),
        BIDS: bids + bids[:10],
        WholeFiles("person_docs").archive: [
            (str(i), body) for i, body in enumerate(PERSON_JSON_SAMPLES)
        ],
        FEED_LINES: feed_lines,
        LOOKUP_LINES: [
            (name, line_no, line)
            for name, lines in SIDE_FILE_SAMPLES.items()
            for line_no, line in enumerate(lines, start=1)
        ],
        MESSAGE_LOG: messages,
        DOCUMENTS: list(
            enumerate(
                [
                    None,
                    "",
                    "\n",
                    "\n".join(SAMPLE_LINES),
                    "\n".join(SAMPLE_LINES) + "\n",
                ]
            )
        ),
        EVENTS: sample_rows(
            200,
            event_id=[1, 2],
            ts=[
                None,
                start_ts,
                start_ts - timedelta(microseconds=1),
                datetime(2024, 1, 1),
            ]
            + make_timestamps(
                -86_400, -3600, 1800, 86_400, 2 * 86_400, 21 * 86_400, -10 * 86_400
            ),
            user_id=[1, 2, 3, None],
            event_type=TEXT_VALUES,
            value=DOUBLE_VALUES,
        ),
    }
    for table, rows in tables.items():
        rng.shuffle(rows)
        table_dir = Path(table.path_in(str(output_dir)))
        table_dir.mkdir()
        for part_index in (0, 1):
            part = make_arrow_table(table.schema, rows[part_index::2])
            pq.write_table(part, table_dir / f"{part_index}.parquet")
    return str(output_dir)
