"""Small test archives. All records are synthetic, and many are deliberately malformed.

Values are sampled from short lists so that duplicates, ties and boundary values occur frequently.
"""

import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from siftwell.sources.archive import FEED_SCHEMAS
from siftwell.sources.schemas import CASE_REPORT, POST_EXPORT
from tests.support import utc

NAMES = [
    "ana",
    "ana",
    "ana",
    "Ana",
    "bob",
    "bob",
    "cy_9",
    "dee",
    "é😀",
    "ｚ",
    "a|b",
    "it's",
    "",
]
TRACKS = ["T1", "T1", "T1", "t1", "T2", "T2", "T3", "T4", "T5", "T6", "T7", "Lost9"]
TAGS = [
    "covid19",
    "COVID19",
    "CoVid19",
    "covid",
    "Flu",
    "flu",
    "mask",
    "café",
    "😀",
    "ｚ",
    " a ",
    "",
]
LANGUAGES = ["en", "en", "en", "in", "in", "EN", "en ", "und", "", None]
WORDS = [
    *(
        "stay",
        "home",
        "Home,",
        "a+b$",
        '"hi"',
        "\\",
        "#",
        "#Café",
        "#a_1",
        "x#y",
        "#e\u0301x",
        "😀",
    ),
    *(
        "@ana",
        "@BOB",
        "@cy_9!",
        "@dee",
        "@",
        "TUNES.com/Track",
        "tunes com track",
        "track",
    ),
]
SEPARATORS = [" ", " ", " ", "  ", "\t", "\n", "\r", "\r\n", "\x0b", "\u00a0", "\u2028"]
NUMBERS = [
    "0",
    "12",
    "12.0",
    "12.7",
    "-3.5",
    "007",
    "1.2K",
    "n/a",
    "NaN",
    "1 204",
    " 5",
    "1e3",
    "",
]
INVALID_TIMESTAMPS = [
    "2020-02-30 10:00:00",
    "2020-11-01",
    "2020-11-01 24:00:00",
    "2020-1-1 1:1:1",
]
DESCRIPTIONS = [
    "red mug.",
    " RED  MUG",
    "red\tmug",
    "mug ,",
    ".",
    "weiß",
    "\ttin",
    '7" "a"',
]
ARTISTS = [
    "['Ab', 'Cd']",
    """["Ef d'Gh", 'Ab']""",
    "['A, B [Trio]']",
    "[]",
    "['']",
    'it\'s "X"',
]

# Boundaries: the start of a month, a week, a collection run and a scheduled ranking run.
BASE_TIMESTAMPS = [
    utc(day) for day in ("2020-11-01", "2020-11-02", "2020-11-16", "2020-12-01 01:00")
]
OFFSETS = [
    0,
    0,
    1,
    -1,
    10,
    600,
    601,
    900,
    -900,
    1_800,
    -1_800,
    1_801,
    3_600,
    -3_600,
    3_601,
    5_400,
]


def write_archive(archive_dir: Path, **feeds: list[dict]) -> str:
    """Write one Parquet file per feed, leaving unspecified feeds empty."""
    archive_dir.mkdir(parents=True, exist_ok=True)
    for feed, schema in FEED_SCHEMAS.items():
        table = pa.Table.from_pylist(feeds.get(feed, []), to_arrow_schema(schema))
        pq.write_table(table, archive_dir / f"{feed}.parquet")
    return str(archive_dir)


class EdgeCaseGenerator(random.Random):
    """Generate random records for every feed."""

    def feeds(self) -> dict[str, list[dict]]:
        return {feed: getattr(self, feed)() for feed in FEED_SCHEMAS}

    def mostly(self, default, *alternatives):
        return self.choice(alternatives or [None]) if self.random() < 0.12 else default

    def some(self, values: list, max_count: int) -> list:
        return self.choices(values, k=self.randint(0, max_count))

    def time(self, fraction: bool = False):
        micros = self.choice([0, 0, 1, 999_999]) if fraction else 0
        return self.choice(BASE_TIMESTAMPS) + timedelta(
            seconds=self.choice(OFFSETS), microseconds=micros
        )

    def time_text(self) -> str:
        text = f"{self.time():%Y-%m-%d %H:%M:%S}"
        return self.mostly(
            text, f" {text}", f"{text}\n", "", "None", *INVALID_TIMESTAMPS
        )

    def text(self) -> str:
        return "".join(word + self.choice(SEPARATORS) for word in self.some(WORDS, 6))

    def wrapped_name(self) -> str:
        name = self.choice(NAMES)
        return self.mostly(f"b'{name}'", name, "b'", f"b'{name}'\n", f"b'{name}\n'")

    def link(self) -> str:
        link = (
            f"https://m.example/track/{self.choice(TRACKS)}{self.choice(['', '?s=1'])}"
        )
        return self.mostly(
            link, "", "/album/T1", "/TRACK/T1", f'/track/? ,"{link}"\r\n'
        )

    def api_posts(self) -> list[dict]:
        posts = {}
        for _ in range(260):
            tags = [
                self.mostly({"text": self.mostly(tag)}) for tag in self.some(TAGS, 4)
            ]
            links = [
                self.mostly({"expanded_url": self.mostly(self.link())})
                for _ in range(2)
            ]
            user = {
                "screen_name": self.mostly(self.choice(NAMES)),
                "followers_count": self.mostly(self.randint(0, 50)),
            }
            post = {
                "id": self.randint(1, 150),
                "created_at": self.mostly(self.time(fraction=True)),
                "full_text": self.mostly(self.text()),
                "lang": self.choice(LANGUAGES),
                "user": self.mostly(user),
                "entities": self.mostly(
                    {
                        "hashtags": self.mostly(tags),
                        "urls": self.mostly(self.some(links, 2)),
                    }
                ),
                "retweeted_status": self.mostly(None, {"id": 1}, {"id": None}),
                "fetched_at": self.time(),
            }
            posts[post["id"], post["fetched_at"]] = post
        return [*posts.values(), *self.sample(list(posts.values()), 20)]

    def scraped_posts(self) -> list[dict]:
        return [
            {
                "date": self.mostly(self.time_text()),
                "tweet": self.mostly(self.text()),
                "username": self.mostly(self.wrapped_name()),
                "all_hashtags": self.mostly(
                    str(self.some(TAGS, 4)), None, "", "solo", "['x,y']"
                ),
                "followers": self.mostly(self.choice(NUMBERS)),
                "languange": self.choice(LANGUAGES),
                "run_at": self.time(),
            }
            for _ in range(900)
        ]

    def file_lines(self, header: str, generate_line) -> list[dict]:
        records = []
        for file_name in ("a.csv", "b.csv", "B.csv", "c.csv", "d.csv"):
            delivered_at = self.choice(BASE_TIMESTAMPS[:2])
            lines = [
                header,
                *(
                    self.mostly(generate_line(), "", " \t", ",", header)
                    for _ in range(40)
                ),
            ]
            records += [
                {
                    "file_name": file_name,
                    "line_no": line_no,
                    "delivered_at": delivered_at,
                    "line": line,
                }
                for line_no, line in enumerate(lines, 1)
            ]
        return records

    def post_file_lines(self) -> list[dict]:
        valid_fields = [
            "a",
            " a ",
            "",
            '""',
            '"a,b"',
            '"say ""hi"""',
            '""""',
            "\\",
            '"\\"',
            "\u2028",
        ]
        malformed_fields = ['"open', 'mid"dle', '"a"b', ' "a"', '"""']

        def generate_line() -> str:
            width = self.mostly(6, 5, 7)
            return ",".join(
                self.mostly(self.choice(valid_fields), *malformed_fields, *valid_fields)
                for _ in range(width)
            )

        # Drop the first file's header.
        return self.file_lines(",".join(POST_EXPORT.names), generate_line)[1:]

    def case_report(self) -> dict:
        day = date(2020, 11, 1) + timedelta(
            days=self.choice([*range(22), *range(29, 37)])
        )
        report = {
            name: self.mostly(str(self.randint(0, 9)), *NUMBERS)
            for name in CASE_REPORT.names
        }
        location = self.mostly(
            self.choice(["Aa", "Aa", "aa", "Flat", "😀"]), "", "ｚ", '"Cc, The"'
        )
        return report | {
            "continent": self.mostly("North", "", "South"),
            "location": location,
            "date": self.mostly(
                str(day), "", "2020-02-30", "2020-11-1", f"{day} ", "14/10/2020"
            ),
            "population": self.mostly("50000", "0", "-5", "", "7800000000.0"),
            "total_tests": self.mostly(
                "1", "9223372036854775807", "9223372036854775808"
            ),
            "new_deaths": "2" if location == "Flat" else report["new_deaths"],
        }

    def case_reports(self) -> list[dict]:
        report_without_metrics = {"location": "Silent", "date": "2020-11-03"}
        return [*(self.case_report() for _ in range(330)), report_without_metrics, {}]

    def case_file_lines(self) -> list[dict]:
        def generate_line() -> str:
            fields = [*self.case_report().values(), "extra" + "," * 30_000]
            return ",".join(fields[: self.mostly(34, 3, 4, 6, 35)])

        return self.file_lines(",".join(CASE_REPORT.names), generate_line)

    def invoice_lines(self) -> list[dict]:
        valid_times = [
            "3/7/2020 9:05",
            "03/07/2020 09:05",
            "3/31/2020 23:59",
            "4/1/2020 0:00",
        ]
        invalid_times = [
            "2/30/2020 9:05",
            "3/7/2020 24:00",
            "3/7/20 9:05",
            "3/7/2020 9:05 ",
            "",
            None,
        ]
        lines = [
            {
                "invoiceno": self.mostly(
                    str(self.randint(1, 30)), "C1", "C2", "", None
                ),
                "stockcode": self.mostly(
                    self.choice("AAABBCDEa"), "007", "😀", "ｚ", "", None
                ),
                "description": self.mostly(
                    self.choice(DESCRIPTIONS), "", None, "two\r\nlines,"
                ),
                "quantity": self.mostly(self.choice([1, 1, 2, 2, 3, 0, -1])),
                "invoicedate": self.mostly(
                    self.choice(valid_times), "12/1/2019 8:00", *invalid_times
                ),
                "customerid": self.mostly(self.randint(1, 8)),
                "country": self.mostly(self.choice(["UK", "UK", "FR", "uk"]), "", None),
            }
            for _ in range(450)
        ]
        overrides = [
            {},
            {"quantity": None},
            {"quantity": 9},
            {"country": None},
            {"country": "DE"},
        ]
        duplicates = [
            line | self.choice(overrides) for line in self.choices(lines, k=120)
        ]
        return [*lines, *duplicates, {}, {}]

    def track_catalog(self) -> list[dict]:
        return [
            {
                "id": self.mostly(self.choice([*TRACKS[:-1], "Unshared"]), "", None),
                "name": self.mostly(self.text()),
                "artists": self.mostly(self.choice(ARTISTS), "", None, "plain"),
                "release_date": self.mostly("2018", "2005-11-26", "", None),
                "duration_ms": self.mostly(2**40),
                "tempo": self.mostly(self.random() * 200, 1e-9, None),
                "energy": self.mostly(0.1),
            }
            for _ in range(40)
        ]

    def topic_messages(self) -> list[dict]:
        messages, offsets = [], [0, 65_530, 2**32 - 5]
        for _ in range(900):
            partition = self.randrange(3)
            offsets[partition] += self.mostly(1, 1, 1, 2, 7, 70_000, 2**33, 2**49)
            fields = [self.time_text(), self.wrapped_name(), self.link(), "extra"]
            joined = "|".join(fields[: self.mostly(3, 1, 2, 4)])
            payload = self.mostly(joined, self.text(), "||", " \t")
            messages.append(
                {
                    "msg_offset": offsets[partition],
                    "msg_partition": partition,
                    "arrived_at": self.time(fraction=True),
                    "msg_key": self.mostly("1"),
                    "value": self.mostly(
                        payload.encode(), None, payload.encode(), payload.encode()
                    ),
                }
            )
        return messages
