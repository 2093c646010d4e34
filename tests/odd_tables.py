"""Small tables of edge-case rows. All texts, including the corrupted ones, are synthetic."""

from datetime import datetime, timedelta, timezone

TEXTS = [
    "Send water! The bridges can't hold 10k trucks!",
    "Send water! The bridges can't hold 10k trucks!",
    None,
    "",
    "  ",
    "!!!",
    "the of and",
    "NA",
    "food\nwater\ttents\r\nnul\x00s bell\x07 unit\x1f",
    'she said "help", then \\ left,\n"\x00" ',
    "WHAT'S needed? they've gone, i'm here, we're cold, i'd go, we'll wait 'send",
    "kits e.g soap from the u.s army, b.g unit, call 9/11 now or e-mail raj kumar",
    "stop! 9/11 !go a;b<c x=y 2^3 6:30 5kg",
    "wide\xa0the gap\u3000of\x85here\u200bthe end",
    "İS İİ \u212aELVIN ΟΔΟΣ Zaléwo 😢😢😢 a🚨 नमस्ते",
    "RT @someone: children and geese need feet washed! mice come",
    "dying skies, news of generously flooded communities; yearly supplies say yyy",
    "\ufeff#starts with a mark",
    "flood " * 3000 + "ends",
    "ok",
]

_CATEGORIES_TEMPLATE = "relevant-1;water-{};high_water-{};never-0;b2b_aid-{}"

_START_TIME = datetime(2026, 3, 1, 23, tzinfo=timezone.utc)


def _timestamp_at(minutes: float) -> datetime:
    return _START_TIME + timedelta(minutes=minutes)


def _scores(*entries: tuple | None) -> list:
    return [entry and {"label": entry[0], "score": entry[1]} for entry in entries]


_GENRES = ["news", "direct", None, "", "News", "news "]
_MESSAGE_IDS = [
    1,
    1,
    2,
    None,
    3,
    4,
    5,
    6,
    7,
    1,
    8,
    9,
    10,
    1,
    11,
    12,
    1,
    None,
    1,
    -(2**63),
]

_INBOX_ROWS = [
    (
        n,
        _timestamp_at(20 * n),
        [None, _timestamp_at(-4000), _timestamp_at(60), _timestamp_at(59.999)][n % 4],
        _GENRES[n % 6],
        text,
    )
    for n, text in enumerate([*TEXTS, "unseen helicopters landing! come quickly"])
]

_PREDICTION_ROWS = [
    (
        1,
        _timestamp_at(0),
        "a",
        1,
        _scores(("water", 0.9), ("relevant", 0.5), ("water", 0.2)),
    ),
    (
        2,
        _timestamp_at(60),
        "a",
        1,
        _scores(("water", float("nan")), ("high_water", None), (None, 0.9), None),
    ),
    (3, _timestamp_at(61), "a", 3, []),
    (4, _timestamp_at(62), "a", 4, None),
    (5, _timestamp_at(63), "B", None, _scores(("water", 0.7))),
    (
        6,
        _timestamp_at(64),
        "B",
        2,
        _scores(("unknown", 0.9), ("Water", 0.9), ("*", 1.0), ("relevant", 0.51)),
    ),
    (
        7,
        _timestamp_at(65),
        "B",
        5,
        _scores(("late", 0.8), ("b2b_aid", 0.8), ("relevant", 0.0)),
    ),
    (8, _timestamp_at(66), "no cells", 77, _scores(("water", 1.0))),
    (
        9,
        _timestamp_at(-9000),
        "a",
        7,
        _scores(("water", 0.9), ("relevant", 0.9), ("relevant", 1.0)),
    ),
    (10, _timestamp_at(67), "B", 6, _scores(("never", 0.6))),
    (11, _timestamp_at(68), "a", 99, _scores(("late", 0.9), ("water", 0.2))),
]

ROWS_BY_TABLE = {
    "messages": [
        (
            2**62 - n if n % 5 == 0 else 3 * n - 10,
            message_id,
            text,
            text and text[:9],
            _GENRES[n % 6],
        )
        for n, (message_id, text) in enumerate(zip(_MESSAGE_IDS, TEXTS, strict=True))
    ],
    "message_categories": [
        (50, 1, _CATEGORIES_TEMPLATE.format(1, 0, 0)),
        (-7, 1, _CATEGORIES_TEMPLATE.format(0, 1, 0)),
        (3, 1, "high_water-1;relevant-1;relevant-1"),
        (60, 1, None),
        (4, 2, _CATEGORIES_TEMPLATE.format(0, 1, 1)),
        (5, 3, ""),
        (6, 4, None),
        (7, 5, "water-10;water-2;Water-1; water-1;water-1 ;water-x;-1;;x;water-1\n"),
        (8, 6, "water-0;water-1;relevant-"),
        (9, 7, _CATEGORIES_TEMPLATE.format(1, 1, 1)),
        (10, None, "nobody-1"),
        (11, 8, "relevant-1"),
        (12, 8, "relevant-0;é-1;😢😢😢"),
        (13, 9, "relevant-1;7-1;_-1"),
        (14, 10, _CATEGORIES_TEMPLATE.format(1, 0, 0)),
        (15, 10, _CATEGORIES_TEMPLATE.format(1, 0, 0)),
        (16, 12, _CATEGORIES_TEMPLATE.format(0, 0, 1)),
        (17, -(2**63), "relevant-1"),
        (2**63 - 1, 99, "late-1"),
    ],
    "csv_uploads": [
        (
            1,
            '\ufeffid,message,original,genre\r\n1,"two\r\n\r\nlines, ""quoted""",NA,news\r\n\r\n'
            '2,short\r\n3,too,many,fields,\r\n4.0,bad id,,\r\n"5"," \\ \x00 ","null",\r\n'
            ",no id,,direct\r\n-7,None,x,y\r\n8,no partner and no line end",
            "id,categories\n1,water-0;high_water-1\n2,\n3,water-1\n4,water-1\nx,water-1\n\n"
            '6,"water-10;;Bad"\n7,meals-1,surplus\n',
        ),
        (
            2,
            "\ufeff\n\nid,message,original,genre\n9223372036854775808,big\n 9,padded\n \n",
            None,
        ),
        (3, None, "id,categories\n1,unpaired-0\n"),
        (4, "id,message,original,genre", ""),
        (
            5,
            'id,message,original,genre\n007,same\n007,same\n""\n',
            "id,categories\nNA\n",
        ),
    ],
    "inbox": _INBOX_ROWS + _INBOX_ROWS[:4],
    "prediction_log": _PREDICTION_ROWS + _PREDICTION_ROWS[:2],
    "stop_words": [("the",), ("and",), ("now",), ("we'll",), ("οδος",)],
    "lemmas": [
        ("children", "Child "),
        ("child", "kid"),
        ("feet", "foot"),
        ("mice", "\tMouse"),
        ("kit", "kit"),
        ("soap", "hand soap"),
    ],
    "word_tags": [
        ("send", "VB"),
        ("mouse", "VBP"),
        ("mice", "NNS"),
        ("flood", "VBD"),
        ("RT", "VB"),
    ],
}
