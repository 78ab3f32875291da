"""Builders for small test tables. All users, comments, names and malformed response bodies are synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tunemill.operators.responses import ACCESS_DENIED_TEXT
from tunemill.sources.schemas import INPUT_TABLES, to_ddl

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}

# Start of a one-hour daylight saving time gap in the tests' time zone.
START_TIME = datetime(2024, 3, 10, 2)


def hours_after_start(n):
    return START_TIME + timedelta(hours=n)


def _make_arrow_table(columns, rows):
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema(
            {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
        ),
    )


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts; ``schema`` is an input table name or a DDL string."""
    columns = INPUT_TABLES.get(schema) or dict(
        column.split() for column in schema.split(",")
    )
    return spark.createDataFrame(_make_arrow_table(columns, rows), to_ddl(columns))


def make_cells_df(spark, triples):
    return make_df(spark, "row_id bigint, col_id bigint, value bigint", triples)


def write_table(path, name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_table(INPUT_TABLES[name], rows), path)


def write_tables(data_dir, **rows):
    """Write every input table to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        write_table(Path(data_dir) / f"{name}.parquet", name, rows.get(name, []))
    return str(data_dir)


def make_weekly_scores(triples):
    return [
        (row_id, user, song, "last_week", score, START_TIME)
        for row_id, (user, song, score) in enumerate(triples)
    ]


def make_comment(comment_id, user_id=1, name="ada", **fields):
    author = {
        "userId": user_id,
        "nickname": name,
        "vipType": 0,
        "userType": 0,
        "avatarUrl": "a.jpg",
    }
    return {
        "commentId": comment_id,
        "likedCount": 1,
        "time": 1_700_000_000_000,
        "content": "hi",
        "user": author,
    } | fields


def make_comment_body(comments, total=20):
    return json.dumps({"code": 200, "total": total, "comments": comments})


def make_comment_response(seq, body, song_id=7, page=1, status=200):
    return (
        seq,
        hours_after_start(seq),
        song_id,
        page,
        f"https://music.example/{song_id}",
        status,
        body,
    )


def make_ranked_song(song_id, score=50, name="tune", artists=((3, "Trio"),)):
    artist_records = [
        {"id": artist_id, "name": artist_name} for artist_id, artist_name in artists
    ]
    return {
        "score": score,
        "song": {
            "id": song_id,
            "name": name,
            "ar": artist_records,
            "al": {"id": 4, "name": "Album"},
        },
    }


def make_rank_body(songs, **fields):
    return json.dumps({"code": 200, "allData": songs} | fields)


def rank(seq, body, user_id=1, status=200):
    return seq, hours_after_start(seq), user_id, status, body


def make_play_list(playlist_id, **fields):
    creator = {
        "birthday": 0,
        "city": 1,
        "province": 2,
        "gender": 1,
        "description": "",
        "signature": "s",
    }
    counts = {"playCount": 5, "trackCount": 6, "subscribedCount": 7}
    return (
        {
            "id": playlist_id,
            "name": "mix",
            "tags": [],
            "subscribers": [],
            "createTime": 0,
            "creator": creator,
        }
        | counts
        | fields
    )


class EdgeCaseTables:
    """Generator of random input tables with many ties, nulls, duplicates, boundary ids and malformed JSON."""

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.users = [-(2**63), -7, 0, 2**63 - 1, *range(1, 30)]
        self.songs = [-(2**63), -3, 0, 2**53 + 1, 2**63 - 1, *range(1, 45)]

    def write(self, data_dir):
        return write_tables(
            data_dir, **{name: getattr(self, name)() for name in INPUT_TABLES}
        )

    def pick(self, *values):
        return self.random.choice(values)

    def maybe(self, value):
        return None if self.random.random() < 0.08 else value

    def user(self):
        return self.pick(5, self.pick(*self.users), self.pick(*self.users))

    def song(self):
        return self.pick(9, self.pick(*self.songs), self.pick(*self.songs))

    def time(self):
        return hours_after_start(self.random.randrange(8) / 2)

    def score(self):
        return self.maybe(self.pick(0, -2, 1, 1, 2, 3, 50, 100))

    def millis(self):
        return self.pick(
            0,
            999,
            -1,
            -1500,
            1_710_037_800_500,
            -62_135_596_800_000,
            253_402_300_799_999,
        )

    def name(self):
        chars = list(
            self.pick(
                "",
                "ab",
                "Rain",
                "日本の歌😀",
                "Blue Moon",
                "été d'or;",
                "Night Train (Live)",
            )
        )
        for _ in range(self.pick(0, 0, 1, 1, 2, 3)):
            pos = self.random.randrange(len(chars) + 1)
            chars[pos : pos + self.pick(0, 1)] = self.pick("", "a", " ", "😁", "歌")
        return "".join(chars)

    def several(self, make_item, max_count):
        return [make_item() for _ in range(self.random.randrange(max_count + 1))]

    def spoil(self, value, probability):
        """Corrupt a JSON value with the given probability by replacing or removing one element at any depth."""
        if self.random.random() >= probability:
            return value
        if (
            not isinstance(value, dict | list)
            or not value
            or self.random.random() < 0.15
        ):
            return self.pick(
                None,
                None,
                "12",
                12,
                1.5,
                3.0,
                True,
                [],
                [None],
                {},
                2**31,
                2**63,
                253_402_300_800_000,
            )
        value = value.copy()
        key = self.pick(*(value if isinstance(value, dict) else range(len(value))))
        value[key] = self.spoil(value[key], 1)
        if self.random.random() < 0.15:
            del value[key]
        return value

    def text_of(self, document):
        text = json.dumps(
            document, ensure_ascii=self.pick(True, False), indent=self.pick(None, 1)
        )
        malformed = (
            "",
            " \n",
            "<html>",
            "[]",
            "null",
            "200",
            text[:-1],
            text + "]",
            text + " {}",
            f"[{text}]",
        )
        return self.pick(*malformed) if self.random.random() < 0.1 else text

    def responses(self, n, make_request, make_payload):
        rows = []
        for seq in range(-10, 3 * n - 10, 3):
            body = {"code": 200} | make_payload()
            if self.random.random() < 0.1:
                key = self.pick(*body)
                body[key] = self.pick(None, "200", -2, {}, 200.5)
                body.pop(self.pick(key, ""), None)
            text = self.pick(
                None, f'{{"msg": "{ACCESS_DENIED_TEXT}"}}', *[self.text_of(body)] * 25
            )
            status = self.pick(None, 404, 503, *[200] * 20)
            rows += [(seq, self.time(), *make_request(), status, text)] * self.pick(
                1, 1, 1, 2
            )
        return self.random.sample(rows, len(rows))

    def stored(self, n, make_row):
        return [
            (row_id, *map(self.maybe, make_row()))
            for row_id in self.random.sample(range(-5, 3 * n), n)
        ]

    def comment_info(self):
        def make_row():
            published_at = self.pick(
                datetime(1970, 1, 1),
                datetime(1970, 1, 1, 5),
                START_TIME - timedelta(self.pick(0, 1, 40, 90)),
            )
            page = self.pick(-1, 0, 1, 2, 3, 6, 70_000, 2**31 - 1)
            song_id = self.pick(self.song(), 9, 11)
            comment_fields = (
                self.random.randrange(90),
                self.pick(self.user(), 77, 78),
                self.pick(0, 1, 9),
                self.pick("", "a\n"),
            )
            return "uri", page, song_id, *comment_fields, published_at, self.time()

        return self.stored(140, make_row)

    def user_info(self):
        return self.stored(
            120,
            lambda: (
                self.random.randrange(2, 90),
                self.name(),
                "0",
                self.pick("0", "11"),
                "a.jpg",
                self.time(),
            ),
        )

    def user_song_relation(self):
        categories = (
            "all_time",
            "all_time",
            "",
            "Last_Week",
            "a/b=c %",
            *["last_week"] * 8,
        )
        rows = self.stored(
            600,
            lambda: (
                self.user(),
                self.song(),
                self.pick(*categories),
                self.score(),
                self.time(),
            ),
        )
        disconnected_ratings = [
            (100, 100, 5),
            (101, 100, 5),
            (101, 101, 6),
            (102, 102, 7),
            (103, 103, 0),
        ]
        return rows + [
            (row_id + 5_000, *rest)
            for row_id, *rest in make_weekly_scores(disconnected_ratings)
        ]

    def song_info(self):
        def make_row():
            artist_ids = self.pick(
                "", "1", "1", "1", "2;2", "1;None", "3;x;-4", "99999999999999999999"
            )
            artist_names = ";".join(self.name() for _ in artist_ids.split(";"))
            return (
                self.random.randrange(2, 90),
                self.name(),
                artist_ids,
                artist_names,
                0,
                "",
                self.time(),
            )

        return self.stored(130, make_row)

    def comment_responses(self):
        def make_element():
            fields = {
                "likedCount": self.maybe(self.pick(0, 1, 9)),
                "time": self.millis(),
                "content": self.maybe(self.name()),
            }
            user_id = self.maybe(
                self.pick(self.user(), self.random.randrange(200, 205))
            )
            return self.spoil(
                make_comment(
                    self.maybe(self.random.randrange(150)),
                    user_id,
                    self.pick("ada", "bo", None),
                    **fields,
                ),
                0.06,
            )

        def make_request():
            return (
                self.maybe(self.pick(9, 9, 11, self.song())),
                self.pick(0, 1, 1, 1, 2, 3, 5),
                "uri",
            )

        return self.responses(
            160,
            make_request,
            lambda: {
                "total": self.pick(-1, 0, 20, 21, 40, 41, 130),
                "comments": self.several(make_element, 5),
            },
        )

    def rank_responses(self):
        def make_element():
            artists = self.several(
                lambda: (self.maybe(self.random.randrange(12)), self.name()), 2
            )
            name = self.pick(ACCESS_DENIED_TEXT, *[self.name()] * 80)
            return self.spoil(
                make_ranked_song(
                    self.maybe(self.pick(self.song(), self.song(), 300, 301)),
                    self.score(),
                    name,
                    artists,
                ),
                0.3,
            )

        def make_payload():
            return {
                "allData": self.several(make_element, 6),
                "weekData": self.several(make_element, 3),
            }

        zero_score_response = rank(
            1_000, make_rank_body([make_ranked_song(100, score=0)]), user_id=100
        )
        return [
            *self.responses(
                70, lambda: [self.pick(self.user(), 77, 400)], make_payload
            ),
            zero_score_response,
        ]

    def playlist_responses(self):
        def make_element():
            playlist = make_play_list(
                self.maybe(self.song()),
                tags=self.several(lambda: self.pick("a", "A", "a ", ""), 3),
            )
            playlist |= {
                "playCount": self.maybe(self.pick(0, 5)),
                "createTime": self.millis(),
                "subscribers": self.several(self.name, 2),
            }
            signature = (
                self.pick("", "　\t", "​")
                + self.name()
                + self.pick("", "\n", "\x85\xa0 ")
            )
            playlist["creator"] |= {
                "birthday": self.millis(),
                "gender": self.pick(None, 0, 1, 2),
                "signature": signature,
            }
            return self.spoil(playlist, 0.2)

        return self.responses(
            90,
            lambda: [self.user()],
            lambda: {"playlist": self.several(make_element, 4)},
        )

    def queue_items(self):
        def make_date_field():
            return {
                "create_date": self.pick(
                    "",
                    "soon",
                    "2024-02-30 00:00:00",
                    str(self.time()),
                    str(self.time()),
                )
            }

        def make_comment_result():
            return self.spoil(
                {
                    "comment_id": self.random.randrange(150),
                    "user_id": self.user(),
                    "vip_type": 1,
                }
                | make_date_field(),
                0.3,
            )

        def make_song_result():
            return self.spoil(
                {"cate": "all_time", "score": self.score(), "song_id": self.song()}
                | make_date_field(),
                0.3,
            )

        message_factories = {
            "comment_jobs": lambda: self.text_of(
                self.spoil({"song_id": self.song(), "page": 2}, 0.5)
            ),
            "user_jobs": lambda: self.pick(
                "", "None", "0", " 12\n", "+5", "-9", "12.0", "１２", "9" * 19, "\xa07"
            ),
            "comment_results": lambda: self.text_of(
                self.spoil(
                    {"page": 1, "comments": self.several(make_comment_result, 4)}, 0.2
                )
            ),
            "song_results": lambda: self.text_of(
                self.spoil(
                    {"user_id": 1, "songs": self.several(make_song_result, 4)}, 0.2
                )
            ),
            "User_Jobs": lambda: "1",
        }
        return [
            (seq, name, message_factories[name]())
            for seq, name in enumerate(
                self.random.choices(list(message_factories), k=150)
            )
        ]
