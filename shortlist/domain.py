"""Column names and default parameters for the recruiting data."""

from dataclasses import dataclass

JOB_CODE = "codigo_vaga"
APPLICANT_CODE = "codigo_profissional"
PAIR_KEY_COLUMNS = (JOB_CODE, APPLICANT_CODE)
STATUS = "situacao_candidado"
LABEL = "contratado"
LISTING_TITLE = "titulo_vaga_prospect"

# Categorical model inputs. Their order determines the one-hot feature indices.
CATEGORICAL_COLUMNS = (
    "nivel_profissional",
    "nivel_academico",
    "nivel_ingles",
    "nivel_espanhol",
    "local",
    "pais",
    "estado",
    "cidade",
    "regiao",
)

# Maps column names to their alternate spellings in the job export and older log payloads.
EXPORT_FIELD_NAMES = {"nivel_profissional": "nivel profissional"}

# A pair is predicted to be a hire at or above this probability.
HIRE_THRESHOLD = 0.7

# Expected F1 score of the production model.
BASELINE_F1 = 0.47

# Scores are rounded to this many decimals before ranking, so floating-point error cannot break ties.
RANK_DECIMALS = 9


@dataclass(frozen=True)
class PairSide:
    """One side of an applicant-job pair, with its field and column names in each table."""

    name: str
    code: str
    text_members: tuple[str, ...]
    categories: tuple[str, ...]
    skill_block: str

    @property
    def members(self) -> tuple[str, ...]:
        """Required fields for this side in a scoring request."""
        return (self.code, *self.text_members, *self.categories)

    @property
    def text(self) -> str:
        """Name of this side's text column in the pair table."""
        return f"{self.name}_text_features"

    @property
    def payload(self) -> str:
        """Name of this side's JSON payload column in the prediction log."""
        return f"input_features_{self.name}"

    @property
    def term_block(self) -> str:
        """Name of the feature block that holds this side's vocabulary."""
        return f"{self.name}_term"


APPLICANT = PairSide(
    name="applicant",
    code=APPLICANT_CODE,
    text_members=(
        "objetivo_profissional",
        "historico_profissional_texto",
        "cv_completo",
    ),
    categories=("local",),
    skill_block="applicant_has",
)

JOB = PairSide(
    name="job",
    code=JOB_CODE,
    text_members=(
        LISTING_TITLE,
        "titulo_vaga",
        "principais_atividades",
        "competencia_tecnicas_e_comportamentais",
        "demais_observacoes",
        "areas_atuacao",
    ),
    categories=tuple(
        name for name in CATEGORICAL_COLUMNS if name not in APPLICANT.categories
    ),
    skill_block="job_requires",
)

SIDES = (APPLICANT, JOB)


@dataclass(frozen=True)
class WordLists:
    """Agency-configured lists of skills, stop words and candidacy statuses."""

    skills: tuple[str, ...] = ()
    stop_words: tuple[str, ...] = ()
    excluded_statuses: tuple[str, ...] = ()
    hired_statuses: tuple[str, ...] = ()
