"""Small synthetic input tables in which almost every row is an edge case.

Values are sampled from short lists, so ties, duplicates and nulls frequently occur together.
"""

import json
import random
from datetime import date, datetime, timedelta

from snapshotlake.schemas import (
    COUNTER_KEY,
    COUNTERS,
    RATINGS,
    SCORE_KEY,
    SCORES,
    STATUSES,
    TITLE_KEY,
)
from snapshotlake.sources.inputs import INPUT_SCHEMAS

IDS = [-3, 0, 1, 2, 4, 4, 4, 5, 7, 10, 2**31, 2**53 + 1, 2**63 - 1]
TITLES = [
    *[
        "Alpha",
        "Alpha",
        "alpha",
        "Alpha ",
        " ALPHA\t",
        "Beta",
        "Gamma  Ray",
        "gamma\r\nray",
    ],
    *["", " ", "null", "7", "Café", "Café", "CAFÉ", "Cafe"],
    *['Say "no"\\', "two\nlines", "あ\U0001f600", "Ａ", " ", "long " * 400],
]
AIRED = [
    *[
        "2020-04-03T00:00:00+00:00",
        "2020-04-03T23:30:00-08:00",
        "2021-01-31",
        "2024-02-29x",
    ]
    * 6,
    *[None] * 8,
    *[
        "1500-03-01",
        "2023-02-29",
        "2019",
        "unknown",
        "",
        " 2020-04-03",
        "2020-4-3",
        "0000-01-01",
    ],
]

# Snapshot dates span month and week boundaries and a gap, and include days 1, 9, 10 and 13.
DAYS = [
    date(2024, 1, 26) + timedelta(days=offset)
    for offset in range(19)
    if offset not in (3, 4)
]
RUN_DAYS = [DAYS[4], DAYS[-1], DAYS[-1] + timedelta(days=1)]
TIMESTAMPS = [
    None,
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 12, 20, 23, 59, 59, 999_999),
    datetime(2023, 12, 21),
    datetime(2023, 12, 21, 11, 59, 59, 999_999),
    datetime(2023, 12, 21, 12),
    datetime(2023, 12, 31, 8),
    datetime(2024, 3, 10, 2, 30),
]

# Invalid or borderline JSON values for an integer field, then non-object and malformed JSON.
EDGE_CASE_NUMBERS = [
    *[
        "7.0",
        "2.5",
        "-2.5",
        "0.49",
        "1e2",
        "-0",
        "2147483647",
        "2147483647.5",
        "-2147483648",
    ],
    *["3000000000", "9223372036854775808", "1e30"],
    *['"7"', '""', '"NaN"', "true", "null", "[1]", "{}"],
]
NON_OBJECTS = ["null", "7", '"text"', "true", "[]", '[{"total": 1}]']
MALFORMED_JSON = ["", " ", "<html>Bad gateway</html>", "{'data': []}", "{data: {}}"]


class EdgeCaseTables:
    """Generate edge-case input tables, each in the method of the same name."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def all(self) -> dict[str, list[dict]]:
        """Return the rows of every input table, keyed by table name."""
        return {name: getattr(self, name)() for name in INPUT_SCHEMAS}

    def catalog_responses(self) -> list[dict]:
        return self._responses(
            60, lambda: {"page": self._of(range(9)), "body": self._page()}
        )

    def stats_responses(self) -> list[dict]:
        def make_response() -> dict:
            body = self._object(
                data=self._statistics(), mal_id=self._sometimes("99", None)
            )
            return {"mal_id": self._of(IDS), "body": self._damaged(body)}

        always_throttled = [
            {
                "response_id": -attempt,
                "run_date": RUN_DAYS[0],
                "mal_id": 77,
                "attempt": attempt,
            }
            | {"status": 429, "fetched_at": datetime(2024, 2, 1, 0, attempt)}
            for attempt in range(1, 13)
        ]
        return self._responses(140, make_response) + always_throttled

    def snapshot_files(self) -> list[dict]:
        partitions = [
            "year=2023/month=10/day=1",
            "year=2023/month=10/day=10",
            "year=2023/month=9/day=30",
        ]
        files = []
        for file_index in range(70):
            dataset = self._sometimes(
                self._of(["ALL_ANIME", "other"]), "all_anime", "anime_stats"
            )
            partition = self._sometimes(
                self._of(["year=2023/month=2/day=30", "year=x"]), *partitions
            )
            file_name = f"part{file_index}" + self._sometimes(
                self._of([".json.tmp", ".JSON"]), ".json"
            )
            make_record = (
                self._landed_document
                if dataset == "anime_stats"
                else self._landed_record
            )
            content = self._damaged(self._array(make_record, 6)) or "[]"
            files.append(
                {
                    "object_key": f"{dataset}/raw/{partition}/{file_name}",
                    "content": content,
                }
            )
        return files

    def catalog_snapshots(self) -> list[dict]:
        records = []
        for mal_id in [*IDS, None]:
            fields = self._catalog_fields()
            for day in self.random.choices(DAYS, k=22):
                changed_field = self._of(list(fields))
                fields = {
                    **fields,
                    changed_field: self._catalog_fields()[changed_field],
                }
                records.append({"snapshot_date": day, "mal_id": mal_id, **fields})
        for day in (date(2023, 12, 31), date(2024, 1, 1)):
            valid_fields = {
                "snapshot_date": day,
                "airing": False,
                "status": STATUSES[day.day % 2],
            }
            records += [
                {**valid_fields, "mal_id": anime_id, "title": self._of(TITLES[:3])}
                for anime_id in IDS
            ]
        return self._numbered(records, "record_no")

    def stats_snapshots(self) -> list[dict]:
        documents = []
        for mal_id in [*IDS, 8]:
            for day in self.random.choices(DAYS, k=30):
                base_count = self._of([0, 10, 10, 20, day.toordinal() % 1000, 2**33])
                counters = {
                    name: self._rarely(self._of([None, -1]), base_count)
                    for name in COUNTERS
                }
                counters["total"] = self._sometimes(self._of([None, 1]), 5 * base_count)
                data = self._rarely(None, {**counters, "scores": self._histogram(day)})
                documents.append({"snapshot_date": day, "mal_id": mal_id, "data": data})
        return self._numbered(documents, "record_no")

    def lake_titles(self) -> list[dict]:
        partition_paths = ["2024/2/1", "2024/2/10", "2024/02/01", "2024/1/2", "a b=c%"]
        rows = [
            {"mal_id": self._of([*IDS, 9]), "partition_path": self._of(partition_paths)}
            | {
                "update_time": self._of([0, 1709251200000, 2**62]),
                **self._catalog_fields(),
            }
            for _ in range(50)
        ]
        return _deduplicate(rows, ("mal_id", "partition_path"))

    def staged_titles(self) -> list[dict]:
        rows = [
            self._catalog_fields()
            | {
                "id": self._sometimes(None, *IDS[2:8]),
                "title": self._sometimes(None, *TITLES[:9]),
            }
            | {
                "favorites": self._of([None, -1, 5, 2**31 - 1]),
                "load_date": self._of(TIMESTAMPS),
            }
            for _ in range(400)
        ]
        return rows + rows[:20]

    def staged_stats(self) -> list[dict]:
        rows = [
            {"anime_id": self._sometimes(None, *IDS), "load_date": self._of(TIMESTAMPS)}
            | {"scores": self._damaged(self._statistics())}
            for _ in range(400)
        ]
        valid_row = {"anime_id": 1, "scores": json.dumps(dict.fromkeys(COUNTERS, 1))}
        return [*rows, *rows[:20], valid_row | {"load_date": datetime(2024, 5, 1)}]

    def title_history(self) -> list[dict]:
        dates = [
            None,
            date(1999, 12, 31),
            date(2023, 3, 31),
            date(2023, 4, 1),
            date(2024, 2, 29),
        ]
        rows = [
            self._catalog_fields()
            | {
                "id": self._of([*IDS[1:], *range(20, 50)]),
                "airing": self._of([True, False]),
            }
            | {
                "title": self._of([*TITLES, *map(str, range(40))]),
                "load_date": self._of(TIMESTAMPS),
            }
            | {"aired_from": self._of(dates), "aired_to": self._of(dates)}
            for _ in range(70)
        ]
        duplicate_title_rows = [
            row | {"id": self._of(IDS[2:8]), "title": self._of(TITLES[:4])}
            for row in rows
        ]
        return _deduplicate(rows + duplicate_title_rows[:15], TITLE_KEY)

    def counter_history(self) -> list[dict]:
        rows = [
            {
                "anime_id": self._of([*IDS, 20, 21, 60]),
                "load_date": self._of(TIMESTAMPS[:-1]),
            }
            | {name: self._rarely(self._of([-1, 2**31 - 1]), 0, 1) for name in COUNTERS}
            for _ in range(90)
        ]
        return _deduplicate(rows, COUNTER_KEY)

    def score_history(self) -> list[dict]:
        rows = [
            {
                "anime_id": self._of([*IDS, 21, 22, 61]),
                "load_date": self._of(TIMESTAMPS),
            }
            | {"score": self._of(range(12)), "percentage": self._of([0.0, 5.0, 12.5])}
            | {"votes": self._rarely(self._of([-5, 2**31 - 1]), 0, 1, 30, 200)}
            for _ in range(500)
        ]
        return _deduplicate(rows, SCORE_KEY)

    def report_requests(self) -> list[dict]:
        date_bounds = [
            None,
            None,
            date.min,
            date(2023, 12, 20),
            date(2023, 12, 21),
            date.max,
        ]
        rows = [
            {
                "anime_id": self._sometimes(None, *IDS, 999),
                "title": self._of([None, *TITLES]),
            }
            | {"from_date": self._of(date_bounds), "to_date": self._of(date_bounds)}
            for _ in range(50)
        ]
        return self._numbered(rows + rows[:5], "request_id")

    def _responses(self, count: int, make_response) -> list[dict]:
        rows = [
            {
                "run_date": self._of(RUN_DAYS),
                "attempt": self._of([1, 1, 2, 2, 3]),
                **make_response(),
            }
            | {"status": self._sometimes(self._of([404, 500]), 200, 200, 429)}
            | {
                "fetched_at": datetime(2024, 2, 13, 23)
                + self._of(range(30)) * self._step()
            }
            for _ in range(count)
        ]
        return self._numbered(rows + rows[:5], "response_id")

    def _step(self) -> timedelta:
        return self._of([timedelta(minutes=5), timedelta(seconds=301, microseconds=1)])

    def _catalog_fields(self) -> dict:
        return {
            "title": self._rarely(None, *TITLES),
            "status": self._sometimes(
                self._of([None, "finished airing", ""]), *STATUSES[:2]
            ),
            "rating": self._sometimes(
                self._of([None, "G", RATINGS[0] + " "]), *RATINGS[:3]
            ),
            "score": self._of([None, 0.0, 7.0, 7.25, 1e-7]),
            "favorites": self._rarely(2**31, None, 0, 12),
            "airing": self._rarely(None, True, False),
            "aired_from": self._of(AIRED),
            "aired_to": self._of(AIRED),
        }

    def _histogram(self, day: date) -> list[dict | None] | None:
        votes = [self._sometimes(900, day.toordinal() % 100) for _ in SCORES]
        total_votes = sum(votes) or 1
        buckets = [
            {
                "score": score,
                "votes": count,
                "percentage": round(100 * count / total_votes, 1),
            }
            for score, count in zip(SCORES, votes, strict=True)
        ]
        invalid_field = self._of(
            [{"score": 11}, {"score": None}, {"votes": None}, {"votes": -4}]
        )
        edge_cases = [
            None,
            [],
            buckets[::-1],
            buckets[4:6],
            buckets + buckets[:1],
            [None, *buckets[1:]],
            [buckets[0] | invalid_field, *buckets[1:]],
            [buckets[0] | {"percentage": self._of([None, 55.5])}, *buckets[1:]],
            [bucket | {"votes": 0} for bucket in buckets],
        ]
        return self._of(edge_cases + [buckets] * 20)

    def _page(self) -> str | None:
        def make_entry() -> str:
            fields = self._encoded_record()
            aired = self._object(
                **{"from": fields.pop("aired_from"), "to": fields.pop("aired_to")}
            )
            return self._object(genres='[{"mal_id": 55}]', aired=aired, **fields)

        last_page = self._sometimes(
            self._of(['"30"', "30.0", "3000000000", "-1"]), "0", "6", "11"
        )
        pagination = self._object(last_visible_page=last_page)
        return self._damaged(
            self._object(pagination=pagination, data=self._array(make_entry, 45))
        )

    def _encoded_record(self) -> dict[str, str]:
        values = {"mal_id": self._of(IDS), **self._catalog_fields()}
        ensure_ascii = self._of([True, False])
        return {
            name: self._rarely(
                self._of(EDGE_CASE_NUMBERS),
                json.dumps(value, ensure_ascii=ensure_ascii),
            )
            for name, value in values.items()
        }

    def _landed_record(self) -> str:
        schema_drift_fields = {
            "episodes": self._of(["12", '"?"', None]),
            "Title": self._rarely('"x"', None),
        }
        return self._object(
            **self._encoded_record(), **schema_drift_fields, trailer="null"
        )

    def _landed_document(self) -> str:
        recent = self._object(
            week=self._number(3), source=self._sometimes("7", '"app"')
        )
        schema_drift_fields = {
            "rewatch": self._of(
                [None, self._object(total=self._number(8), recent=recent)]
            ),
            "flags": self._of([None, self._array(lambda: self._number(2), 3)]),
        }
        return self._object(
            data=self._statistics(**schema_drift_fields),
            mal_id=self._number(self._of(IDS)),
        )

    def _statistics(self, **extra_fields: str | None) -> str:
        def make_bucket() -> str:
            return self._object(
                score=self._number(self._of(range(12))),
                votes=self._number(self._of([0, 1, 30])),
                percentage=self._rarely(
                    self._of(EDGE_CASE_NUMBERS), "5", "5.0", "12.50", "0.0"
                ),
            )

        counters = {name: self._number(self._of([0, 1])) for name in COUNTERS}
        return self._object(
            **counters, scores=self._array(make_bucket, 5), **extra_fields
        )

    def _number(self, typical_value: int) -> str:
        return self._rarely(self._of(EDGE_CASE_NUMBERS), str(typical_value))

    def _object(self, **members: str | None) -> str:
        encoded_members = [
            f'"{k}": {v}' for k, v in members.items() if v and self._rarely(False, True)
        ]
        self.random.shuffle(encoded_members)
        return self._rarely(
            self._of(NON_OBJECTS),
            "{" + self._of([",", " ,\n"]).join(encoded_members) + "}",
        )

    def _array(self, make_element, max_length: int) -> str:
        elements = (make_element() for _ in range(self._of(range(max_length + 1))))
        return self._rarely(
            self._of(["null", "{}", '"[]"']), f"[{', '.join(elements)}]"
        )

    def _damaged(self, text: str) -> str | None:
        intact = [text, text, f" \n{text}\r\n\t"]
        truncated = [None, text[:-1], text[: len(text) // 2]]
        with_trailing_data = [text + "x", f"{text},{text}", text + text]
        return self._sometimes(
            self._of(truncated + with_trailing_data + MALFORMED_JSON), *intact
        )

    def _numbered(self, rows: list[dict], id_column: str) -> list[dict]:
        row_ids = self.random.sample(range(10 * len(rows)), len(rows))
        return [
            {**row, id_column: row_id}
            for row, row_id in zip(rows, row_ids, strict=True)
        ]

    def _of(self, values):
        return self.random.choice(values)

    def _sometimes(self, edge_case, *typical_values):
        return edge_case if self.random.random() < 0.15 else self._of(typical_values)

    def _rarely(self, edge_case, *typical_values):
        return edge_case if self.random.random() < 0.04 else self._of(typical_values)


def _deduplicate(rows: list[dict], key_columns: tuple[str, ...]) -> list[dict]:
    return list(
        {tuple(row[column] for column in key_columns): row for row in rows}.values()
    )
