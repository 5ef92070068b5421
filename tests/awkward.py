"""Test tables sampled from small pools of edge-case values, so nulls, duplicates, orphan keys and ties occur together.

All values are synthetic, and the malformed text is intentional.
"""

import csv
import io
import json
from datetime import UTC, datetime, timedelta
from random import Random

from newslake.schemas import ARTICLE_FIELDS, HEADLINE_FIELDS, SECTION_NAME_FIELDS

# The last two IDs sort differently by code point than by UTF-16 code unit.
EDGE_CASE_IDS = ["", "A1", "a1 ", "caf\u00e9", "cafe\u0301", "\uffee", "\U0001f4f0"]
STORED_IDS = [f"a{number}" for number in range(40)] + EDGE_CASE_IDS
KNOWN_IDS = STORED_IDS + [f"n{number}" for number in range(12)]
DELIVERED_IDS = (
    KNOWN_IDS[30:] + [f"d{number}" for number in range(30)] + [None, "d1 ", "D1"]
)
TEXTS = [
    None,
    "",
    " ",
    "None",
    "Options: None left, True?",
    'She said "no", twice',
    "it's a back\\slash\\",
    "two\nlines\r\nand a\rreturn\t",
    "no\u00a0break \u200b \U000e0001 \U0001f600",
    "#1 in New York and India",
    "London. Am\u00e9rica, CHINA",
    "London calling Eure\u0301pe and Russi\u0301a",
    "New\u00a0York",
]
SECTIONS = [None, "", "World", "World", "World ", "world", 'The "Arts"', "U.S.", "U.S."]
DESKS = [None, "", "Metro", "Foreign", "metro"]
FIRST_NAMES = [None, "", "Ada", "ADA", "Ad\u00e1", "Ada\u0301", "Bo"]
MIDDLE_NAMES = [None, "", "B.", "bea", "Cy"]
LAST_NAMES = [None, "", "Lim", "Lim", "lim", "O'Neil"]
CATEGORIES = [None, "", "subject", "subject", "places"]
TERMS = [
    None,
    "",
    "Rain",
    "rain",
    "Farmers' Markets",
    "a, b",
    "\uffee",
    "\U0001f4f0",
    *"PQRSTUVWXYZ",
]
DATES = [
    None,
    "",
    "unknown",
    "2024-03-09",
    "2024-03-10T02:30:00+0000",
    "2024-04-30T23:30:00-0400",
    "2024-03-01 00:10:00+05:30",
    "2023-11-05T04:00:00Z",
    "2024-02-29T12:00:00Z",
    "2023-02-29T12:00:00Z",
    "2024-13-41T10:00:00+0000",
    "2024-03-02T10:00:00",
]
COUNTS = [
    "1200.0",
    "812.5",
    "0.0",
    "100",
    "-2.5",
    " 7",
    "007",
    "1e3",
    "1e999",
    "n/a",
    "NaN",
    "2147483647.5",
    "",
    None,
]
FAILED_RESPONSE_BODIES = [
    None,
    "",
    "<p>busy</p>",
    '{"fault": {}}',
    '{"response": {"docs": null}}',
    '{"response": {"docs": [',
]


class _RandomDataGenerator(Random):
    def sometimes(self, value):
        return None if self.random() < 0.12 else value

    def entries(self, factory, length_bound: int):
        return self.sometimes(
            [self.sometimes(factory()) for _ in range(self.randrange(length_bound))]
        )

    def instant(self):
        month_start = datetime(
            self.choice([2022, 2022, 2023]),
            self.choice([1, 2, 3, 7, 12]),
            1,
            tzinfo=UTC,
        )
        return self.sometimes(
            month_start + timedelta(microseconds=self.choice([-1, 0, 10**12]))
        )

    def rank(self):
        return self.choice([None, 1, 1, 2, 3])

    def section(self) -> dict:
        return dict(
            zip(
                SECTION_NAME_FIELDS,
                map(self.choice, (SECTIONS, [None, "", "Sub"], DESKS)),
            )
        )

    def names(self) -> dict:
        name_parts = map(self.choice, (FIRST_NAMES, MIDDLE_NAMES, LAST_NAMES))
        return dict(zip(("firstname", "middlename", "lastname"), name_parts))

    def keyword(self) -> dict:
        major = self.choice([None, "", "Y", "N"])
        return {
            "name": self.choice(CATEGORIES),
            "value": self.choice(TERMS),
            "rank": self.rank(),
            "major": major,
        }

    def texts(self, fields) -> dict:
        return {field: self.choice(TEXTS) for field in fields}

    def article(self, article_id, pub_date) -> dict:
        word_count = self.choice([None, 0, 10, 999, 2**31 - 1])
        return self.texts(ARTICLE_FIELDS) | {
            "_id": article_id,
            "pub_date": pub_date,
            "word_count": word_count,
        }

    def document(self) -> dict:
        persons = self.entries(
            lambda: self.names()
            | self.texts(["title", "role"])
            | {"rank": self.rank()},
            5,
        )
        if persons and persons[0]:
            persons.append(persons[0] | {"rank": self.rank()})
        return self.article(self.choice(DELIVERED_IDS), self.choice(DATES)) | {
            **self.section(),
            "headline": self.sometimes(self.texts(HEADLINE_FIELDS)),
            "keywords": self.entries(self.keyword, 9),
            "byline": self.sometimes(
                self.texts(["original", "organization"]) | {"person": persons}
            ),
        }

    def body(self):
        documents = [self.sometimes(self.document()) for _ in range(self.randrange(7))]
        json_options = {
            "indent": self.choice([None, 1]),
            "ensure_ascii": self.random() < 0.5,
        }
        text = json.dumps({"response": {"docs": documents}}, **json_options)
        return self.choice(
            [text] * 8
            + [text[:-1], text + " and more", self.choice(FAILED_RESPONSE_BODIES)]
        )

    def cell(self, value):
        text = repr(value)
        return self.choice(
            [text] * 12 + [None, "", text[:-1], text + " and more", "plain words", "12"]
        )

    def history_row(self) -> dict:
        document = self.document()
        byline = document["byline"] and document["byline"] | {"checked": True}
        return document | {
            "word_count": self.choice(COUNTS),
            "print_page": self.choice(COUNTS),
            "headline": self.cell(document["headline"]),
            "keywords": self.cell(
                self.choice(
                    [document["keywords"], [self.keyword()] * 2, self.keyword()]
                )
            ),
            "byline": self.cell(
                self.choice([byline, byline, [byline, {"person": [self.names()]}], []])
            ),
        }

    def record(self, fields: list) -> str:
        buffer = io.StringIO()
        row = self.choice([fields] * 12 + [fields[:-1], [*fields, "extra"]])
        csv.writer(
            buffer, quoting=self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(row)
        return buffer.getvalue().removesuffix("\r\n")

    def export_lines(self) -> list[tuple[str, str]]:
        section_ids = [
            "1",
            "2",
            "02",
            "3",
            "9000000000",
            "x",
            "",
            "99999999999999999999",
        ]
        columns = "snippet word_count web_url print_section uri section_id article_id source document_type".split()
        columns += (
            "type_of_material lead_paragraph pub_date abstract _id print_page".split()
        )
        articles = [
            self.article(self.choice(DELIVERED_IDS), self.choice(DATES))
            | {
                "word_count": self.choice(COUNTS),
                "section_id": self.choice([*section_ids, "7"]),
                "article_id": 1,
            }
            for _ in range(90)
        ]
        keywords = [
            [
                self.choice([self.randrange(70), "keyword_id"]),
                *self.keyword().values(),
                self.choice(DELIVERED_IDS),
            ]
            for _ in range(160)
        ]
        return [
            *(
                ("article.csv", text)
                for text in (
                    ",".join(columns),
                    "",
                    "," * 14,
                    "," * 14 + '"never closed',
                )
            ),
            *(
                ("article.csv", self.record([article[name] for name in columns]))
                for article in articles
            ),
            ("section.csv", ",,,3"),
            *(
                (
                    "section.csv",
                    self.record([*self.section().values(), self.choice(section_ids)]),
                )
                for _ in range(25)
            ),
            *(("keywords.csv", self.record(fields) + "\r") for fields in keywords),
        ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all twelve tables, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    author_ids = [*map(str, range(5, 60)), *EDGE_CASE_IDS]
    section_ids = [*range(1, 50, 2), 2**40]
    keyword_ids = [*range(1, 240, 2), 2**41]
    complete_row = {name: "None" for name in rng.history_row()}
    archive_rows = (
        [rng.history_row() for _ in range(120)]
        + [complete_row] * 3
        + [complete_row | {"uri": "none"}]
    )
    first_poll_time = datetime(2024, 2, 29, 12, tzinfo=UTC)
    facts = [
        {
            "article_id": rng.sometimes(rng.choice(KNOWN_IDS[4:])),
            "section_id": rng.choice([*section_ids, 4]),
            "highlight_id": rng.randrange(70),
        }
        for _ in range(110)
    ]
    tables = {
        "articles": [
            rng.article(article_id, rng.instant()) for article_id in STORED_IDS
        ],
        "sections": [
            {"section_id": section_id, **rng.section()} for section_id in section_ids
        ],
        "headlines": [
            {
                "highlight_id": i,
                **rng.texts(HEADLINE_FIELDS),
                "article_id": rng.choice([None, *KNOWN_IDS]),
            }
            for i in range(3, 66)
        ],
        "article_facts": facts + facts[:12] * 270,
        "authors": [{"authorid": author_id, **rng.names()} for author_id in author_ids],
        "article_authors": [
            {
                "articleid": rng.choice(KNOWN_IDS),
                "authorid": rng.choice([*author_ids, "?"]),
                "ranking": rng.rank(),
            }
            for _ in range(100)
        ],
        "keywords": [
            dict(
                zip(
                    (
                        "keyword_id",
                        "keyword_name",
                        "keyword_value",
                        "keyword_rank",
                        "major",
                    ),
                    row,
                )
            )
            for row in (
                (keyword_id, *rng.keyword().values()) for keyword_id in keyword_ids
            )
        ],
        "article_keywords": [
            {
                "article_id": rng.choice(KNOWN_IDS),
                "keyword_id": rng.choice([*keyword_ids, 4]),
            }
            for _ in range(260)
        ],
        "monthly_docs": [
            {
                "doc_seq": i**5,
                "archive_year": year,
                "archive_month": month,
                **rng.document(),
            }
            for i, (year, month) in enumerate(
                rng.choices([(2023, 12), (2024, 4)], k=130)
            )
        ],
        "daily_pages": [
            {
                "poll_id": i**6,
                "fetched_at": first_poll_time + timedelta(hours=6 * i),
                "body": rng.body(),
            }
            for i in range(45)
        ],
        "archive_rows": [
            {"row_no": 3 * i, **row} for i, row in enumerate(archive_rows)
        ],
        "export_lines": [
            {"line_no": i, "file_name": name, "line_text": text}
            for i, (name, text) in enumerate(rng.export_lines())
        ],
    }
    tables["article_authors"] += [
        link | {"ranking": rng.rank()} for link in tables["article_authors"][:15]
    ]
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
