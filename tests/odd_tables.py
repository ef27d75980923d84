"""A small archive dataset covering the edge cases and bad data that the jobs must handle.

All rows are synthetic, and the malformed pages and corrupt bundles are intentional.
"""

import hashlib
import random
import re
import zipfile
from datetime import date, datetime, timedelta

from tests.support import (
    BASE_URL,
    LANDING_HTML,
    build_listing_xml,
    write_table,
    build_zip_bytes,
)

DAILY = "pub/m/daily/bars/"
MONTHLY = "pub/m/monthly/bars/"
TICKS = "pub/m/daily/ticks/"
SYMBOLS = ["AZUD", "aZUD", "É&ZUD", "𠀋ZUD", "A B+ZUD", "m"]
BROKEN_SYMBOLS = [
    "LOOP",
    "GAP",
    "CUT",
    "BUSY",
    "SILENT",
    "HEADLESS",
    "NOLANDING",
    "UNLISTED",
]
# Falls in the daylight saving time gap of the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)


def _daily_keys(directory, symbol, first=0, last=45):
    days = (
        date(2024, 1, 25) + timedelta(n)
        for n in range(first, last)
        if n not in (3, 4, 40)
    )
    return [f"{directory}{symbol}-1m-{day}.zip" for day in days]


KEYS = {
    **{
        f"{DAILY}{s}/1m/": _daily_keys(f"{DAILY}{s}/1m/", s, last=45 - 3 * n)
        for n, s in enumerate(SYMBOLS)
    },
    **{
        f"{TICKS}{s}/raw/{s}/": _daily_keys(f"{TICKS}{s}/raw/{s}/", s, 10, 20)
        for s in ("AZUD", "m")
    },
    **{
        f"{MONTHLY}{s}/1m/": [
            f"{MONTHLY}{s}/1m/{s}-1m-{month}.zip"
            for month in ("2023-10", "2024-01", "2024-02")
        ]
        for s in SYMBOLS[:3]
    },
}
URLS = [f"{BASE_URL}/{key}" for keys in KEYS.values() for key in keys]
EDGE_CASE_LINES = [
    "",
    " \t\r",
    f"\u00a0{URLS[1]}\x1c\r",
    f"\ufeff{URLS[2]}",
    "# a comment",
    "inner\rreturn and\u2028separator",
    URLS[3].removeprefix("https://"),
    URLS[4].replace("https", "http"),
    URLS[5].replace("https", "HTTPS"),
    f"{URLS[6]}?next=https://other.example/{'x' * 3000}",
    "https://other.example/a.zip",
    f"{BASE_URL}/../../outside.zip",
    f"{BASE_URL}/pub/..",
    f"{BASE_URL}/pub/a..b.zip",
    f"{BASE_URL}/pub/m",
    "/absolute/path.zip",
    "https://",
]


def specs():
    pairs = [
        *(
            (f"{DAILY}SYMBOL/1m/", glob)
            for glob in (
                "*ZUD",
                "?ZUD",
                "[!a]ZUD",
                "*[+&]*",
                "[A*",
                "{A,a}ZUD",
                "*.zip",
            )
        ),
        *((f"{DAILY}SYMBOL/1m/", symbol) for symbol in ("OPEN", *BROKEN_SYMBOLS)),
        ("pub/m/monthly_bars/SYMBOL/1m/", "*"),
        (f"{MONTHLY}SYMBOL/1m/", "*"),
        (f"{TICKS}SYMBOL/raw/SYMBOL/", "[a-z]"),
        (f"{DAILY}SYMBOL/1m/", "*ZUD"),
        ("SYMBOL/", "p*"),
        ("pub/never/SYMBOL/", "*"),
        ("pub/empty/SYMBOL/", "*"),
        (None, None),
        ("", "*"),
        ("pub/SYMBOL/", ""),
        ("pub/symbol/", "*"),
        ("pub/SYMBOL", "*"),
    ]
    return [(index * 10**10 - 5, *pair) for index, pair in enumerate(pairs)]


def _pages():
    rng = random.Random(1)

    def add_metadata(key):
        size = rng.choice([0, 1, 500, None, "n/a", "-3", "9" * 30, *[20, 21, 22] * 5])
        modified_at = rng.choice(
            [
                None,
                "unknown",
                "2023-12-31T23:59:59.500Z",
                f"2024-03-{rng.randint(10, 20)}T02:30:00Z",
            ]
        )
        return key, size, modified_at

    for prefix, keys in KEYS.items():
        extra_keys = [
            prefix + name
            for name in ("a.zip.CHECKSUM", "A.ZIP", "b.zip ", "X-1m-2024-02-30.zip")
        ]
        last_page = build_listing_xml(
            [*extra_keys, "", "outside.zip"], [f"{prefix}old/"], truncated="1"
        )
        yield prefix, "", build_listing_xml(
            map(add_metadata, keys[:2]), truncated=" TRUE\n"
        )
        yield prefix, keys[1], build_listing_xml(
            map(add_metadata, keys[1:]), truncated="true", next_marker="m 2&"
        )
        yield prefix, "m 2&", re.sub("<(/?)(?=[A-Z])", r"<\1b:", last_page).replace(
            "xmlns", "xmlns:b"
        )
        yield prefix, "stale", build_listing_xml(
            map(add_metadata, keys[:3]), truncated="true"
        )

    yield "", "", build_listing_xml(directories=["pub/", "pub/m/daily/"])
    yield "pub/", "", build_listing_xml(
        directories=["pub/m/", "pub/empty/", "pub/", ""], truncated=None
    )
    yield "pub/m/", "", build_listing_xml(
        directories=["pub/m/daily/", "pub/m/monthly/"]
    )
    yield "pub/m/daily/", "", build_listing_xml(directories=[DAILY, TICKS])
    yield "pub/empty/", "", build_listing_xml()
    yield DAILY, "", build_listing_xml(
        [f"{DAILY}root.zip"], [f"{DAILY}{s}/" for s in SYMBOLS], "true", "more"
    )
    yield DAILY, "more", build_listing_xml(
        directories=[f"{DAILY}{s}/" for s in ("AZUD", "OPEN", *BROKEN_SYMBOLS)]
    )
    yield MONTHLY, "", build_listing_xml(
        directories=[f"{MONTHLY}{s}/" for s in SYMBOLS[:3]]
    )
    yield TICKS, "", build_listing_xml(directories=[f"{TICKS}AZUD/", f"{TICKS}m/"])

    def build_truncated_page(next_marker):
        return build_listing_xml(truncated="true", next_marker=next_marker)

    for symbol, marker, xml in [
        ("OPEN", "", build_truncated_page("")),
        ("LOOP", "", build_truncated_page("a")),
        ("LOOP", "a", build_truncated_page("b")),
        ("LOOP", "b", build_truncated_page("a")),
        ("GAP", "", build_truncated_page("é ~*+%/")),
        ("CUT", "", build_truncated_page("a")),
        ("CUT", "a", build_listing_xml([f"{DAILY}CUT/1m/CUT-1m-2024-01-01.zip"])[:-5]),
        ("BUSY", "", "<Error><Code>Busy</Code></Error>"),
        ("SILENT", "", None),
        (
            "HEADLESS",
            "a",
            build_listing_xml(["top-1m-2024-01-01.zip", "pub/B-1m-2024-01.zip"]),
        ),
        ("NOLANDING", "", build_truncated_page("a")),
    ]:
        yield f"{DAILY}{symbol}/1m/", marker, xml


def listing_pages():
    pages = [
        (
            (*page, 1, None, DST_GAP_TIMESTAMP)
            if page[2]
            else (*page, 3, "timeout", DST_GAP_TIMESTAMP)
        )
        for page in _pages()
    ]
    return pages + pages[::4]


def landing_pages():
    edge_case_pages = {
        f"{DAILY}NOLANDING/1m/": 'var BUCKET_URL = "https://quoted.example";',
        MONTHLY: "var BUCKET_URL = 'wrapped\n'; // var BUCKET_URL = 'https://first.example';"
        + LANDING_HTML,
        "blank/": "var BUCKET_URL = '';" + LANDING_HTML,
        "unfetched/": None,
    }
    pages = {prefix: LANDING_HTML for prefix, *_ in _pages()} | edge_case_pages
    return [(f"{BASE_URL}/?prefix={prefix}", html) for prefix, html in pages.items()]


def remote_objects():
    rng = random.Random(2)
    bodies = {
        url: rng.randbytes(rng.choice([0, 20, 21, 2000]))
        for url in URLS
        if rng.random() < 0.95
    }
    for url, body in list(bodies.items())[::2]:
        digest = hashlib.sha256(body).hexdigest().encode()
        sidecars = [
            digest + b"  a.zip\n",
            digest.upper(),
            digest + b"0",
            b"0" * 64 + b"\t\xff",
            b"\xff" * 70,
            b"",
        ]
        bodies[f"{url}.CHECKSUM"] = rng.choice(sidecars)
    extra_bodies = {
        f"{BASE_URL}/{key}": b"other"
        for key in ("../../outside.zip", "pub/a..b.zip", "lone.zip.CHECKSUM")
    }
    return list((bodies | extra_bodies).items())


def remote_faults():
    rng = random.Random(3)
    patterns = [
        [1],
        [1, 2],
        [1, 2, 3],
        [2, 3],
        [1, 3],
        range(1, 6),
        range(1, 9),
        range(1, 17),
    ]
    return [
        (url, n, f"HTTP {500 + n}")
        for url in [*URLS[::2], "# a comment"]
        for n in rng.choice(patterns)
    ]


def manifest_lines():
    rng = random.Random(4)
    deliveries = {
        ("all$*.txt", DST_GAP_TIMESTAMP): URLS[::2],
        ("all$*.txt", DST_GAP_TIMESTAMP + timedelta(hours=12)): URLS + URLS[:5],
        ("all$*ZUD.txt", DST_GAP_TIMESTAMP): URLS[:40] + EDGE_CASE_LINES,
        ("all$[a]?{b}.txt", DST_GAP_TIMESTAMP): URLS[20:60],
        ("_hidden: 100%.txt", DST_GAP_TIMESTAMP): [EDGE_CASE_LINES[3], *URLS[30:35]],
        (".dot.txt", datetime(1969, 12, 31, 23, 59, 59, 999_999)): URLS[:1],
        ("notes.md", DST_GAP_TIMESTAMP): URLS[:2],
        ("emptied.txt", DST_GAP_TIMESTAMP): [f"{BASE_URL}/withdrawn.zip", *URLS[:3]],
        ("emptied.txt", DST_GAP_TIMESTAMP + timedelta(days=1)): [" ", ""],
        **{
            ("often.txt", DST_GAP_TIMESTAMP + timedelta(hours=5 * n)): [
                "",
                *rng.choices(URLS[:4], k=4),
            ]
            for n in range(135)
        },
    }
    records = [
        (*delivery, 3 * n - 4, line)
        for delivery, lines in deliveries.items()
        for n, line in enumerate(lines)
    ]
    records += [
        ("sparse.txt", DST_GAP_TIMESTAMP, 7 << (10 * n), url)
        for n, url in enumerate(URLS[:6])
    ]
    return rng.sample(records, len(records))


def bundles():
    manifest_name = "pub_m_daily_bars_SYMBOL_1m_$*ZUD.txt"
    valid_zip = build_zip_bytes(
        ("a.txt", URLS[9] * 9), ("lost.txt", URLS[9]), compression=zipfile.ZIP_STORED
    )
    ignored_members = [
        ("sub/", ""),
        ("sub/c.txt", URLS[0]),
        (".hidden.txt", URLS[0]),
        ("d.TXT", URLS[0]),
    ]
    return [
        (
            "z/urls/20240301.zip",
            build_zip_bytes(
                ("a.txt", URLS[0]), ("b.txt", URLS[1]), (manifest_name, "\n".join(URLS))
            ),
        ),
        (
            "x/urls/20240302.zip",
            build_zip_bytes(
                ("a.txt", URLS[2]), ("b.txt", ""), ("é*.txt", "\r".join(URLS[:9]))
            ),
        ),
        (
            "y/urls/20240302.zip",
            build_zip_bytes(
                ("a.txt", URLS[3]),
                ("a.txt", "\r\n".join(EDGE_CASE_LINES * 2)),
                *ignored_members,
            ),
        ),
        (
            "x/urls/20240303.zip",
            build_zip_bytes(
                (manifest_name, "\n".join(URLS[:50] * 2) + "\n"),
                ("failed.txt", "\n \n"),
            ),
        ),
        ("x/urls/20240304.zip", build_zip_bytes()),
        ("x/urls/20240305.zip", b""),
        ("x/urls/20240306.zip", valid_zip[:-30]),
        ("x/urls/20240307.zip", valid_zip[30:]),
        ("x/urls/20240308.zip", valid_zip.replace(b"https", b"httpx", 1)),
    ]


def mirror_files():
    rng = random.Random(5)
    suffixes = [
        [""],
        [""],
        [""],
        [".done"],
        ["", ".done"],
        [".DONE"],
        [".done.done"],
        [".tmp"],
        [],
        [],
    ]
    paths = {
        url.removeprefix("https://") + suffix
        for url in URLS
        for suffix in rng.choice(suffixes)
    }
    paths |= {
        url.removeprefix("https://")
        for url in URLS
        if "/AZUD/1m/AZUD-1m-2024-02" in url
    }
    paths |= {
        f"archive.example/{name}"
        for name in ("withdrawn.zip.done", "_index", ".lock", "../../outside.zip")
    }
    paths |= {
        f"archive.example/{MONTHLY}m/1m/m-1m-2024-02.zip.done",
        "no-directory",
        "other.example//a%20b:c.zip",
    }
    return [
        (
            path,
            rng.choice([0, 20, 21]),
            DST_GAP_TIMESTAMP + timedelta(days=rng.randint(0, 12)),
        )
        for path in sorted(paths)
    ]


def mirror_contents():
    return [
        (path, path.encode()[-size:] if size else b"")
        for path, size, _ in mirror_files()
    ]


def failures():
    rng = random.Random(6)
    records = [
        (
            rng.choice(["r1", "r/2=é", "", "007", "sync-20240710"]),
            rng.choice(["download", "download", "listing", "Download"]),
            rng.choice([None, "emptied.txt", "all$*.txt"]),
            rng.choice([*URLS[40:80], *EDGE_CASE_LINES[9:]]),
            rng.choice([None, 3]),
            rng.choice([None, "HTTP 404", "timeout"]),
            DST_GAP_TIMESTAMP + timedelta(days=rng.randint(0, 2)),
        )
        for _ in range(300)
    ]
    return records + records[:20]


def fetch_log():
    rng = random.Random(7)
    records = []
    for request_id in range(900):
        minute = rng.choice([0, 1, 2, 3, 5, 29, 30, 31, 200_000])
        failed = rng.random() < (0.2 if minute in (2, 31) else 0.85)
        records.append(
            (
                request_id,
                f"run-{rng.randint(0, 9)}",
                None,
                rng.choice([*URLS[:8], "HTTPS://Other.example", "no scheme"]),
                rng.choice([1, 1, 2, 2, 3, 3, 4]),
                DST_GAP_TIMESTAMP
                + timedelta(minutes=minute, microseconds=rng.randrange(120) * 500_001),
                rng.choice([None, 0, -5, 400, 1000, 70_000]),
                rng.choice([None, 200, 429]),
                rng.choice([None, 0, 99]),
                rng.choice(["timeout", ""]) if failed else None,
            )
        )
    return [
        *records,
        *records[::9],
        (-1, "instant", "a.txt", URLS[0], 1, DST_GAP_TIMESTAMP, None, 200, 5, None),
    ]


TABLES = [
    specs,
    landing_pages,
    listing_pages,
    remote_objects,
    remote_faults,
    manifest_lines,
    bundles,
    mirror_files,
    mirror_contents,
    failures,
    fetch_log,
]


def write_all_tables(output_dir):
    """Write all tables to a directory as Parquet and return its path as a string."""
    for build_table in TABLES:
        write_table(
            f"{output_dir}/{build_table.__name__}.parquet",
            build_table(),
            build_table.__name__,
        )
    return str(output_dir)
