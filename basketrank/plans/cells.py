"""Column names and scoring rules for sparse matrix multiplication.

The left matrix is a ``(row, key, x)`` table and the right matrix a ``(key, column, y)`` table. The
product has a *cell* for each row and column that share a key. Additional numeric columns in either
table are row or column attributes, and each cell inherits both sets.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from basketrank.columns import SUPPORT
from basketrank.functions.numeric import ColumnOrArray, to_fixed_point

ROW, KEY, COLUMN = "row", "key", "column"
X, Y = "x", "y"

# Left-table columns that hold a column id of the product. That row's cell is either excluded from
# ranking or returned regardless of its rank. Wanted cells are returned with WANTED_RANK.
EXCLUDED, WANTED = "excluded", "wanted"
WANTED_RANK = 0

# Built-in row attribute: the row's number of entries in the left matrix.
ROW_SIZE = "row_size"

# Zero-based index of the score that ranked an output cell, for rules with multiple scores.
RANKING = "ranking"

Cells = Mapping[str, ColumnOrArray]
ScoreFn = Callable[[Cells], ColumnOrArray]
FusionFn = Callable[
    [Cells, Sequence[ColumnOrArray], Sequence[ColumnOrArray]], ColumnOrArray
]


@dataclass(frozen=True)
class CellRule:
    """Defines how cells are aggregated, scored and ranked.

    The functions run on both Spark columns and NumPy arrays; see ``functions.numeric``.

    :param terms: named expressions to sum over a cell's shared keys. ``support`` counts the keys.
    :param score: computes a cell's score from its sums and attributes. A missing score drops the
        cell. Multiple score functions produce independent rankings from the same sums.
    :param decimals: decimal places used to compare scores, or ``None`` to compare exactly.
    :param amend: overrides sums before scoring, to account for terms the right matrix omits.
    :param fuse: fuses multiple scores into one ranking. Receives the cells, their scores, and each
        score's rank among all of the row's non-excluded cells.
    :param prefer: tie-breaker attribute for the output ranking; higher values rank first.
    :param by_column: rank cells per column instead of per row. Requires a single score.
    """

    terms: Mapping[str, Callable[[ColumnOrArray, ColumnOrArray], ColumnOrArray]]
    score: ScoreFn | Sequence[ScoreFn]
    decimals: int | None = None
    amend: Callable[[Cells], Cells] | None = None
    fuse: FusionFn | None = None
    prefer: str | None = None
    by_column: bool = False

    @property
    def has_rankings(self) -> bool:
        """Whether the output has a separate ranking for each score."""
        return not (callable(self.score) or self.fuse)

    def evaluate(self, cells: Cells) -> tuple[list[ColumnOrArray], ColumnOrArray]:
        """Return the cells' scores for each ranking and their support counts."""
        if self.amend:
            cells = {**cells, **self.amend(cells)}
        score_fns = [self.score] if callable(self.score) else self.score
        return [score_fn(cells) for score_fn in score_fns], cells[SUPPORT]

    def comparable(self, score: ColumnOrArray) -> ColumnOrArray:
        """Return the sort key used to rank ``score``."""
        return score if self.decimals is None else to_fixed_point(score, self.decimals)
