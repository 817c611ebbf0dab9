"""Generate a small, deterministic dataset with a high rate of edge cases.

All data is synthetic, including the names, addresses and malformed JSON.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shortlist.domain import (
    APPLICANT,
    CATEGORICAL_COLUMNS,
    EXPORT_FIELD_NAMES,
    JOB,
    SIDES,
    PairSide,
)

SKILLS = [
    "sql",
    "python",
    "javascript",
    "java",
    "c#",
    ".net",
    "machine learning",
    "ci/cd",
    "cobol",
]
STOP_WORDS = ["de", "com", "até"]
EXCLUDED_STATUSES = ["Desistiu", "Inscrito"]
HIRED_STATUSES = ["Aprovado", "Entrevista Técnica"]

KNOWN_TERMS = [
    "gestão",
    "dados",
    "python",
    "análise",
    "数据",
    "m²",
    "a_b",
    "ci",
    "com",
    "2024",
]
VOCABULARY = [
    *KNOWN_TERMS,
    *STOP_WORDS,
    *[
        "Python",
        "JavaScript",
        "MySQL",
        "C#",
        ".NET",
        "Machine",
        "learning",
        "machine learning",
    ],
    *[
        "CI/CD",
        "GESTÃO",
        "gesta\u0303o",
        "𝒜𝒷",
        "ｚｚ",
        "🙂",
        "x",
        '"citado"',
        "a\\b",
        "novo",
    ],
]
SEPARATORS = [
    " ",
    " ",
    " ",
    "  ",
    ", ",
    "\n",
    "\r\n",
    "\r",
    "\t",
    "\xa0",
    "\x1f",
    "\u2028",
    "\u200b",
]
CATEGORY_VALUES = [
    "Sul",
    "Sul",
    "Sul",
    "sul",
    " Sul",
    "Norte",
    "",
    "NA",
    "None",
    "São Paulo",
    "a_b.c/d",
]
STATUSES = [
    *EXCLUDED_STATUSES,
    *HIRED_STATUSES,
    *HIRED_STATUSES,
    "aprovado",
    "Reprovado",
    "Reprovado",
    "",
    None,
]
JOB_CODES = ["500"] * 5 + ["1", "01", " 1", "", "2", "3", "4", "ç", 'a"b']
APPLICANT_CODES = ["900"] * 14 + ["07", "7 ", "", "𝒜", "ｚ", *map(str, range(1, 26))]
INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "[]",
    '"{}"',
    "7",
    '{"a": "cu',
    "{} {}",
    '{"a": 1}]',
    "{'a': 1}",
]
EXTREME_IDS = [-(2**63), -1, 0, 2**63 - 1]

# Timestamps cluster around midnight, the boundaries of the default log period and the rollover.
BURST_TIMES = [
    datetime(2025, 3, day, hour, tzinfo=UTC)
    for day, hour in [(10, 17), (11, 0), (11, 14), (11, 16)]
]

_COLUMN_TYPES = {"contratado": pa.int32()}


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Write all input tables to a directory as Parquet files."""
    generator = _DataGenerator(seed)
    tables = {
        "applicants": generator.export(
            APPLICANT.code, APPLICANT_CODES[12:-2], generator.applicant, 70
        ),
        "vacancies": generator.export(JOB.code, JOB_CODES[:-1], generator.vacancy, 30),
        "prospects": generator.export(JOB.code, JOB_CODES[3:], generator.listing, 25),
        "training_pairs": [generator.pair(row_id) for row_id in generator.ids(150)],
        "predict_requests": generator.redelivered(
            [generator.request(row_id) for row_id in generator.ids(60)]
        ),
        "prediction_logs": [
            generator.prediction(row_id) for row_id in generator.ids(500)
        ],
        "hire_feedback": generator.redelivered(
            [generator.call(row_id) for row_id in generator.ids(500)]
        ),
        "telemetry": generator.redelivered(
            [generator.event(row_id) for row_id in generator.ids(1500)]
        ),
        "model_features": _add_ids(
            "feature_no",
            generator.model("1.0", overlap=-0.3) + generator.model("2.0", overlap=0.4),
        ),
        "word_lists": _add_ids("word_no", _word_list_rows()),
    }
    for name, rows in tables.items():
        generator.shuffle(rows)
        columns = {
            key: pa.array([row[key] for row in rows], _COLUMN_TYPES.get(key))
            for key in rows[0]
        }
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")


def _add_ids(id_column: str, rows: list[dict]) -> list[dict]:
    return [{id_column: 3 * i, **row} for i, row in enumerate(rows)]


def _word_list_rows() -> list[dict]:
    word_lists = {
        "skill": SKILLS,
        "stop_word": STOP_WORDS,
        "excluded_status": EXCLUDED_STATUSES,
        "hired_status": HIRED_STATUSES,
    }
    return [
        {"list_name": name, "term": term}
        for name, terms in word_lists.items()
        for term in terms
    ]


class _DataGenerator(random.Random):
    def ids(self, count: int) -> list[int]:
        return EXTREME_IDS + self.sample(
            range(-(2**62), 2**62, 3), count - len(EXTREME_IDS)
        )

    def redelivered(self, rows: list[dict]) -> list[dict]:
        return (
            rows + self.choices(rows, k=len(rows) // 10) + rows[-1:] * (len(rows) // 2)
        )

    def instant(self) -> datetime:
        offset = timedelta(
            minutes=self.randint(-8, 8), microseconds=self.choice([-1, 0, 0, 1])
        )
        return self.choice(BURST_TIMES) + offset

    def text(self) -> str:
        words = self.choices(VOCABULARY, k=self.choice([0, 1, 2, 5, 12]))
        return "".join(self.choice(SEPARATORS) + word for word in words)

    def members(self, side: PairSide) -> dict:
        codes = JOB_CODES if side is JOB else APPLICANT_CODES
        return {
            side.code: self.choice(codes),
            **{name: self.text() for name in side.text_members},
            **{name: self.choice(CATEGORY_VALUES) for name in side.categories},
        }

    def patchy(self, fields: dict, *replacements: object, chance: float = 0.2) -> dict:
        """Randomly drop some fields and overwrite others with one of ``replacements``."""
        retained = {
            name: value for name, value in fields.items() if self.random() > chance / 2
        }
        keys_to_corrupt = [
            name for name in retained if replacements and self.random() < chance / 2
        ]
        return retained | {name: self.choice(replacements) for name in keys_to_corrupt}

    def json(self, value: object) -> str | None:
        if self.random() < 0.12:
            return self.choice(INVALID_JSON_OBJECTS)
        return json.dumps(
            value, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )

    def export(
        self, key_column: str, codes: list[str], make_record, count: int
    ) -> list[dict]:
        shared_record = make_record()
        records = [
            self.choice([{}, shared_record, *[make_record()] * 4]) for _ in range(count)
        ]
        return [
            {
                "entry_no": row_id,
                key_column: self.choice(codes),
                "record_json": self.json(record),
            }
            for row_id, record in zip(self.ids(count), records)
        ]

    def applicant(self) -> dict:
        def make_section() -> dict:
            fields = {
                name: self.choice(CATEGORY_VALUES)
                for name in ("nome", "email", "local", "cidade")
            }
            extra_fields = {
                "objetivo_profissional": self.text(),
                "idade": self.randint(18, 70),
            }
            return self.patchy(fields | extra_fields, None, chance=0.7)

        work_history = [
            self.patchy({"descricao_atividades": self.text()}, None) for _ in range(3)
        ]
        sections = {
            "infos_basicas": make_section(),
            "informacoes_pessoais": make_section(),
            "formacao": {"local": "ignorado", "Nome": ""},
            "historico_profissional": self.sample(
                [*work_history, None, "texto"], self.randint(0, 4)
            ),
        }
        invalid_values = (None, [], {}, '{"nome": "texto"}')
        return self.patchy(sections, *invalid_values) | self.patchy(
            {"cv": self.text()}, None
        )

    def vacancy(self) -> dict:
        def make_section() -> dict:
            job_fields = self.members(JOB).items()
            fields = {
                EXPORT_FIELD_NAMES.get(name, name): value for name, value in job_fields
            }
            extra_fields = {"cliente": "Acme", "nivel_profissional": "x"}
            return self.patchy(fields | extra_fields, None, chance=0.6)

        section_names = ("informacoes_basicas", "perfil_vaga", "beneficios")
        sections = {name: make_section() for name in section_names}
        return self.patchy(sections, None, [], "texto")

    def listing(self) -> dict:
        def make_prospect() -> object:
            fields = {
                "codigo": self.choice(APPLICANT_CODES),
                "situacao_candidado": self.choice(STATUSES),
                "nome": self.choice(CATEGORY_VALUES),
                "comentario": self.text(),
            }
            return self.choice(
                [None, "900", *[self.patchy(fields, None, chance=0.1)] * 20]
            )

        prospects = [make_prospect() for _ in range(self.choice([0, 5, 15, 15, 150]))]
        job_fields = self.patchy(
            {"titulo": self.text(), "modalidade": "Remoto"}, None, chance=0.5
        )
        return job_fields | self.patchy({"prospects": prospects}, None, "nenhum", {})

    def pair(self, pair_id: int) -> dict:
        return {
            "pair_id": pair_id,
            APPLICANT.text: self.choice([None, self.text(), self.text(), self.text()]),
            JOB.text: self.choice(
                ["Gestão de dados com Python e SQL", self.text(), self.text()]
            ),
            **{
                name: self.choice([*CATEGORY_VALUES, None])
                for name in CATEGORICAL_COLUMNS
            },
            "contratado": int(self.random() < 0.3),
        }

    def request(self, request_id: int) -> dict:
        def make_payload(side: PairSide) -> dict:
            fields = self.members(side) | {"extra": [1], "LOCAL": 2}
            return self.patchy(fields, None, 7, True, ["x"], chance=0.015)

        applicants = [make_payload(APPLICANT) for _ in range(self.choice([0, 1, 2, 6]))]
        applicants += self.choice(
            [applicants[:1], applicants[:1], [], [], [], [], [], [None, "x"]]
        )
        body = self.patchy(
            {"job": make_payload(JOB), "applicants": applicants},
            None,
            {},
            "x",
            chance=0.08,
        )
        return {
            "request_id": request_id,
            "ts": self.instant(),
            "body_json": self.json(body),
        }

    def prediction(self, prediction_id: int) -> dict:
        def make_payload(side: PairSide) -> str | None:
            field_names = ("nivel profissional", "cidade", "local")
            extra_fields = {name: self.choice(CATEGORY_VALUES) for name in field_names}
            return self.json(
                self.patchy(extra_fields, chance=1.6) | self.patchy(self.members(side))
            )

        return {
            "id": prediction_id,
            "ts": self.instant(),
            JOB.code: self.choice(JOB_CODES[:8]),
            APPLICANT.code: self.choice(APPLICANT_CODES[:24]),
            "predicted_probability": self.choice(
                [0, 0.3, 0.7, 1, self.random(), self.random()]
            ),
            "actual_outcome": self.choice([None, None, None, True, False]),
            **{side.payload: make_payload(side) for side in SIDES},
        }

    def call(self, feedback_id: int) -> dict:
        return {
            "feedback_id": feedback_id,
            "feedback_ts": self.instant(),
            JOB.code: self.choice([*JOB_CODES[:9], None]),
            APPLICANT.code: self.choice([*APPLICANT_CODES[:25], None]),
            "was_hired": self.choice([True, False] * 6 + [None]),
        }

    def event(self, event_id: int) -> dict:
        kind, metric = self.choice(
            [
                *[("counter", "http_requests_total")] * 3,
                ("counter", "successful_predictions_total"),
                ("counter", "prediction_errors_total"),
                *[("histogram", "http_request_duration_seconds")] * 3,
                ("histogram", "prediction_duration_seconds"),
                ("histogram", "drift_calculation_duration_seconds"),
                ("histogram", "applicants_per_prediction_request"),
                ("gauge", "model_version"),
                ("gauge", "data_drift_score"),
            ]
        )
        return {
            "event_id": event_id,
            "ts": self.instant() + timedelta(seconds=self.choice([0, 0, 15, 44])),
            "service": self.choice(["api", "api", "monitor"]),
            "instance_name": self.choice(["a", "a", "b"]),
            "kind": kind,
            "metric": metric,
            "method": self.choice(["POST", "POST", "POST", "post", None]),
            "endpoint": self.choice(
                ["/predict", "/predict", "/feedback", "/predict/", "", None]
            ),
            "status_code": self.choice(
                ["200", "200", "200", "500", "503", "5\n\n", "5000", None]
            ),
            "feature_name": self.choice(["local", "", None]),
            "value": self.choice(
                [None, -1, 0.005, 0.075, 10, 1e6, self.random(), self.random()]
            ),
        }

    def model(self, version: str, overlap: float) -> list[dict]:
        one_hot_features = [
            f"{name}_{value}"
            for name in CATEGORICAL_COLUMNS
            for value in sorted(set(CATEGORY_VALUES))
        ]
        blocks = {
            **{side.term_block: self.sample(KNOWN_TERMS, 8) for side in SIDES},
            **{side.skill_block: [*self.sample(SKILLS, 7), "dados"] for side in SIDES},
            "category": self.sample(one_hot_features, 50),
            "overlap": ["common_skills_count"],
            "intercept": ["intercept"],
        }
        return [
            {
                "model_version": version,
                "block": block,
                "feature": feature,
                "idf": self.uniform(1, 5),
                "coefficient": overlap if block == "overlap" else self.coefficient(),
            }
            for block, features in blocks.items()
            for feature in features
        ]

    def coefficient(self) -> float:
        return self.choice([0.0, 0.25, -0.25, self.gauss(0, 0.6), self.gauss(0, 0.6)])
