"""Generate a small dataset of edge cases. All patients, records and malformed lines are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from epitally.plans.standard_sql import CONDITIONS

BOUNDARY_DATES = [
    boundary + timedelta(days=offset)
    for boundary in (
        *(date(year, month, 1) for year in range(2000, 2005) for month in (1, 7)),
        date(2021, 1, 1),
    )
    for offset in (-1, 0, 1)
] + [
    date(1900, 1, 1),
    date(2099, 12, 31),
    date(2001, 2, 28),
    date(2001, 5, 28),
    date(1, 1, 1),
    date(9999, 12, 31),
]
MALFORMED_DATES = [
    None,
    "",
    "NA",
    " ",
    "2002-02-30",
    "2002-3-14 ",
    "2002-03-1T",
    "2002-03-14\n",
    " 2002-03-14",
    "٢٠٠٢-٠٣-١٤",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " 5",
    "5\n",
    "3.0",
    "90+",
    "2147483648",
    "٣",
    "0",
    "-1",
    "+18",
    "07",
    "11",
]
ETHNICITIES = [
    *(
        "Lowland",
        "Lowland ",
        " Lowland",
        "lowland",
        "Sørvani",
        "Ireland",
        "Overall",
        "I",
    ),
    *(None, "", " ", "null", "none", "MISSING"),
    *("a, b", "a", '"', '""', 'say "hi", then', "two\nlines", "three\r\nlines\r"),
    *("back\\slash\\", "#hash", "${x}", "😀"),
]
REGIONS = [
    "North Vale",
    "West Moor",
    "East Fen",
    "Mid Wold",
    "Uplands",
    "Ireland",
    "b, c",
    "c",
    None,
    "",
    "null",
]
PRACTICES = [
    "p1",
    "p1",
    "p1",
    "p2",
    "p3",
    "p4",
    "p5",
    "p 6",
    "P1",
    "p",
    "null",
    "",
    None,
]
AGE_CATEGORIES = ["0-16", "41-50", "81+"]

GOLD_CONDITIONS = (
    *(
        "cprd_asthma__1",
        "cprd_type_2_diabetes__2",
        "cprd_heart_failure__3",
        "cprd_stroke__4",
        "cprd_gout__5",
    ),
    *("rosacea__6", "cprd_asthma__7", "heart_failure__8"),
)
AURUM_CONDITIONS = (
    *(
        "cprdaurum_asthma__1",
        "cprdaurum_type2diabetes__2",
        "cprdaurum_heartfailure__3",
        "cprdaurum_stroke__4",
    ),
    *("cprdaurum_dyslexia__5", "rosacea__6", "cprdaurum_stroke__7", "heart_failure__8"),
)
CSV_HEADERS = {
    "plain.csv": "PATIENT_ID,PRACTICE_ID,INDEX_DATE,END_DATE,SEX,AGE,AGE_CATEGORY,ETHNICITY,IMD_DECILE,B.SMOKER,"
    "B_MEDI:CPRD_ASTHMA:1,BD_MEDI:CPRD_ASTHMA:1,BD_MEDI:CPRD_ASTHMA:5,BD_MEDI:CPRD_HAY_FEVER:3,BD_MEDI:HAYFEVER",
    "spaced.csv": ' SEX , AGE_CATEGORY,"INDEX_DATE",END_DATE ,BD_MEDI:HAYFEVER:2, BD_MEDI:CPRD_HAY_FEVER:1 ,'
    "BD_MEDI:CPRDAURUM_Dyslexia:4,BD_MEDI:GOUT,ETHNICITY,ETHNICITY,,age,BD_ASTHMA,BD_MEDI:ASTHMA:1:2",
    "single.csv": "PATIENT_ID",
    "broken header.csv": 'PATIENT_ID,"SEX',
}
_PATIENT_HEADER = "PATIENT_ID,INDEX_DATE,END_DATE,SEX,AGE,AGE_CATEGORY,ETHNICITY,HEALTH_REGION,IMD_DECILE"
WIDE_CSV_HEADERS = {
    "slots.csv": f"{_PATIENT_HEADER},BD_MEDI:CPRD_ASTHMA:1,BD_MEDI:CPRD_ASTHMA:287,BD_MEDI:GOUT,BD_MEDI:CPRD_HAY_FEVER:3,"
    "B_MEDI:CPRD_GOUT:4,BD_MEDI:CPRDAURUM_KNEEPAIN:5,BD_MEDI:CPRD_Gout",
    "order.csv": f"BD_MEDI:HAYFEVER:2,BD_MEDI:CPRD_PSEUDO_GOUT:1,BD_MEDI:GOUT:9,{_PATIENT_HEADER},BD_MEDI:ROSACEA,"
    "BD_MEDI:CPRD_CPRD_ROSACEA",
    "unmapped.csv": f'{_PATIENT_HEADER},"BD_MEDI:CPRD_KNEE_PAIN:1", BD_MEDI:CPRD_KNEEP_AIN,BD_MEDI:CPRD_ASTHMA:2,BD_ASTHMA',
    "broken header.csv": 'PATIENT_ID,"SEX',
}

_TYPES = {
    **dict.fromkeys(
        (
            "patient_id",
            "patid",
            "update_id",
            "line_no",
            "study_id",
            "numerator",
            "headcount",
        ),
        pa.int64(),
    ),
    **dict.fromkeys(("bmi", "denominator"), pa.float64()),
    **dict.fromkeys(("recorded_at", "received_at"), pa.timestamp("us")),
    "withdrawn": pa.bool_(),
    "period_date": pa.date32(),
}


def write_awkward_tables(output_dir: Path, seed: int = 7) -> str:
    """Write all standard tables to the output directory as Parquet and return its path."""
    generator = _TableGenerator(seed)
    patients = [generator.patient(index) for index in range(1500)]
    tables = {
        "patients": patients + generator.choices(patients[:40], k=150),
        "patient_updates": generator.updates(),
        "gold_extract": [
            generator.extract_row(n, GOLD_CONDITIONS)
            | {"townsend": generator.choice("12")}
            for n in range(600)
        ],
        "aurum_extract": [
            generator.extract_row(n, AURUM_CONDITIONS) for n in range(400, 1300)
        ],
        "extract_lines": generator.lines(CSV_HEADERS),
        "hospital_records": generator.hospital_records(),
        "study_counts": generator.study_counts(),
        **generator.lookups(),
        "wide_extract_lines": _TableGenerator(seed).lines(WIDE_CSV_HEADERS),
    }
    for name, rows in tables.items():
        generator.shuffle(rows)
        schema = pa.schema(
            [(column, _TYPES.get(column, pa.string())) for column in rows[0]]
        )
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], schema),
                output_dir / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(output_dir)


class _TableGenerator(random.Random):
    def mostly(
        self, default: object, edge_cases: list, edge_case_rate: float = 0.15
    ) -> object:
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def day(self, start_year: int, end_year: int) -> date:
        offset = timedelta(self.randrange(365 * (end_year - start_year)))
        return self.mostly(date(start_year, 1, 1) + offset, BOUNDARY_DATES)

    def day_text(self, start_year: int, end_year: int) -> str | None:
        return self.mostly(
            self.day(start_year, end_year).isoformat(), MALFORMED_DATES, 0.05
        )

    def record(self, probability: float = 0.4) -> str | None:
        return (
            self.day_text(1999, 2006)
            if self.random() < probability
            else self.choice([None, ""])
        )

    def person(self, index: int) -> dict:
        return {
            "patient_id": 2**40 + index,
            "practice_id": self.choice(PRACTICES),
            "index_date": self.day_text(1995, 2003),
            "end_date": self.day_text(2001, 2015),
            "sex": self.mostly(self.choice("FM"), ["I"], 0.05),
            "age": self.mostly(str(self.randrange(12, 40)), EDGE_CASE_NUMBERS),
            "age_category": self.choice(AGE_CATEGORIES),
            "ethnicity": self.mostly("Lowland", ETHNICITIES, 0.5),
            "health_region": self.mostly("North Vale", REGIONS, 0.6),
        }

    def patient(self, index: int) -> dict:
        conditions = {name: self.record() for name in CONDITIONS}
        conditions |= {"bd_epilepsy": self.record(0.01), "bd_narcolepsy": None}
        return self.person(index) | {
            "imd_decile": self.mostly(str(self.randint(1, 10)), EDGE_CASE_NUMBERS),
            "bmi": self.mostly(
                self.gauss(26, 5),
                [None, float("nan"), float("inf"), float("-inf"), -3.0, 0.0, 1e5],
            ),
            **conditions,
        }

    def updates(self) -> list[dict]:
        updates = []
        for update_id in range(400):
            timestamp = datetime(2022, 1, self.randint(1, 3))
            metadata = {
                "update_id": update_id,
                "recorded_at": timestamp,
                "received_at": timestamp,
            }
            metadata["withdrawn"] = self.random() < 0.3
            patient = self.patient(self.mostly(self.randrange(1400, 1600), [3, 5], 0.3))
            updates.append(
                metadata
                | patient
                | {
                    "health_region": self.mostly(
                        patient["health_region"], ["New Shore"]
                    )
                }
            )
        return updates + updates[:60]

    def extract_row(self, index: int, conditions: tuple[str, ...]) -> dict:
        extra_fields = {
            "practice_patient_id": self.choice(["x", "", None]),
            f"b_medi__{conditions[0]}": "1",
        }
        return (
            self.person(index)
            | extra_fields
            | {f"bd_medi__{name}": self.record() for name in conditions}
        )

    def csv_field(self, column: str) -> str:
        if "DATE" in column or "BD_" in column:
            day = self.day(
                *{"INDEX_DATE": (1995, 2003), "END_DATE": (2001, 2015)}.get(
                    column, (1999, 2006)
                )
            )
            edge_cases = [
                "",
                "",
                "",
                "31-2-2002",
                "2002-03-14",
                "07-03-2002",
                "7-3-02",
                "7-3-2002 ",
                "007-3-2002",
            ]
            value = self.mostly(
                f"{day.day}-{day.month}-{day.year:04d}",
                edge_cases,
                0.5 if "BD_" in column else 0.05,
            )
        else:
            value = "".join(
                str(
                    self.patient(self.randrange(99)).get(column.lower()) or ""
                ).splitlines()
            )
        needs_quotes = '"' in value or "," in value or self.random() < 0.1
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    def lines(self, headers: dict[str, str]) -> list[dict]:
        records = []
        for file_index, (file_name, header) in enumerate(headers.items()):
            file_lines = [header]
            for _ in range(500):
                line = ",".join(
                    self.csv_field(column.strip(' "')) for column in header.split(",")
                )
                malformed_lines = ["", line + ",,", line[:-12], line + '"']
                malformed_lines += [
                    prefix + line for prefix in ('"', 'a"b', '"a"b', ' "a"')
                ]
                file_lines += [self.mostly(line, malformed_lines)] * self.mostly(1, [2])
            for n, text in enumerate(file_lines):
                records.append(
                    {
                        "file_name": file_name,
                        "line_no": 5 * file_index + 2 * n,
                        "line_text": text,
                    }
                )
        return records

    def hospital_records(self) -> list[dict]:
        records = [
            {"patid": 2**40 + self.mostly(self.randrange(1500), [700])}
            | {
                f"hes_{name}": self.record()
                for name in ("stroke", "heart_failure", "type_2_diabetes")
            }
            | {"diagnosis_codes": self.choice([None, "", "AB-1;" * 2000])}
            for _ in range(900)
        ]
        return records + records[:30]

    def study_counts(self) -> list[dict]:
        strata = [f"{age}, {sex}" for age in AGE_CATEGORIES for sex in "FMI"]
        levels = [
            "Q1 (most deprived)",
            "Q1(most deprived)",
            "a, b",
            "Ireland",
            "null",
            "I",
            "",
        ]
        labels = [
            ("Overall", ""),
            ("Overall", "all"),
            ("SEX", "I"),
            ("AGE_CATEGORY", "0-16"),
        ]
        labels += [("AGE_CATEGORY, SEXUAL", "x")]
        labels += [
            ("AGE_CATEGORY, SEX", stratum)
            for stratum in (*strata, "0-16,F", "I, F", "81+, M, extra")
        ]
        for group in ("ETHNICITY", "REGION", "SMOKER, CARER"):
            labels += [(group, level) for level in levels] + [
                (f"AGE_CATEGORY, SEX, {group}", "0-16")
            ]
            labels += [
                (f"AGE_CATEGORY, SEX, {group}", f"{stratum}, {level}")
                for stratum in strata
                for level in levels
            ]
        counts = [
            {"study_id": study_id, "metric": metric, "condition_name": condition}
            | {"group_name": group, "subgroup": subgroup}
            | {
                "period_date": date(2005, 1, 1),
                "numerator": self.randrange(14) * self.mostly(1, [0, 1000]),
            }
            | {
                "denominator": self.mostly(
                    self.uniform(5, 900), [0.0, 1e-8, -4.0, 10.0], 0.05
                )
            }
            for study_id in (1, 2)
            for metric in ("incidence", "prevalence", "")
            for condition in ("BD_MEDI:CPRD_A_B:4", "BD__MEDI")
            for group, subgroup in labels
            if self.random() < 0.9
        ]
        return counts + counts[::9]

    def lookups(self) -> dict[str, list[dict]]:
        def build_numbered_rows(columns: str, *rows: tuple) -> list[dict]:
            return [
                dict(zip(("line_no", *columns.split()), (n, *row), strict=True))
                for n, row in enumerate(rows)
            ]

        scores = [
            ("1", "9"),
            ("1", "'2'"),
            ("2", "10*"),
            ("3", "4"),
            ("3", None),
            ("4", "é_ ٣.0"),
        ]
        scores += [("", "*"), (None, "5")]
        return {
            "patient_deprivation": build_numbered_rows(
                "patid imd",
                *(
                    (2**40 + self.randrange(1500), self.choice(EDGE_CASE_NUMBERS))
                    for _ in range(1500)
                ),
            ),
            "practice_deprivation": build_numbered_rows(
                "file_name pracid imd", *(("scores.csv", *score) for score in scores)
            ),
            "practice_moves": build_numbered_rows(
                "gold_pracid aurum_pracid",
                *(
                    ("2", "99"),
                    ("2", "3"),
                    ("3", "4"),
                    ("3", None),
                    ("4", "3"),
                    (None, "1"),
                    ("5 ", "1"),
                    ("77", "88"),
                ),
            ),
            "condition_map": build_numbered_rows(
                "paper_short_name gold aurum",
                ("Dyslexia", "CPRD_UNKNOWN", "BD_MEDI:CPRDAURUM_CPRD_Dyslexia:3"),
                ("Hay fever", "CPRD_ASTHMA", None),
                ("\tHay fever ", " CPRD_HAY_FEVER:12 ", "GOUT"),
                ("Rosacea", "ROSACEA", "CPRDAURUM_STROKE"),
                ("rosacea", "cprd_rosacea", ":1"),
                ("Heart `failure`, any.", "CPRD_HEART_FAILURE:1:2", "HEART_FAILURE"),
                (" ", "CPRD_ASTHMA", ""),
                (None, None, None),
                ("Nothing", "_", ""),
            ),
            "standard_population": [
                {"age": age, "sex": sex, "headcount": self.randrange(1, 9000)}
                for age in (
                    *map(str, range(0, 90, 2)),
                    "90+",
                    "Total",
                    "115",
                    "114",
                    " 5",
                    "+7",
                    "007",
                    "99999999999",
                )
                for sex in ("Female", "Male", "Persons", "female")
            ],
        }
