"""State, update steps and stopping criteria for a single k-means fit (Lloyd, 1982)."""

from __future__ import annotations

import pickle
from dataclasses import asdict, dataclass, field, replace

import numpy as np

from flockwise.kernels.cloud import WeightedPoints
from flockwise.kernels.nearest import nearest

RUNNING = "running"
CONVERGED = "converged"
CYCLING = "circling"
EMPTY_CLUSTER = "empty_cluster"
MAX_ITER = "max_iter"

_ROUNDING_TOLERANCE = 1e-13
_MAX_CYCLE_LENGTH = 8


@dataclass(frozen=True)
class FitOptions:
    """Stopping criteria and empty-cluster handling for a fit.

    Attributes:
        on_empty: ``keep`` leaves the centre unchanged, ``refill`` relocates it to the cluster with the
            largest squared error and ``stop`` ends the fit.
        tolerance: 0 runs until no label changes. Otherwise the fit ends once updating the centres
            would reduce the squared error by no more than this fraction.
        look_ahead: apply ``tolerance`` to a full extra iteration from the cluster means instead. Use
            this when the output is the labels rather than the centres.
        max_iter: the maximum number of iterations.
        count_moves: count the points reassigned in each iteration, which nearly doubles the cost of a scan.
    """

    on_empty: str = "keep"
    tolerance: float = 0.0
    look_ahead: bool = False
    max_iter: int | None = None
    count_moves: bool = False

    def __post_init__(self) -> None:
        if self.on_empty not in ("keep", "refill", "stop"):
            raise ValueError(
                f"on_empty must be keep, refill or stop, not {self.on_empty!r}"
            )
        if self.max_iter is not None and self.max_iter < 1:
            raise ValueError(f"max_iter must be at least 1, not {self.max_iter}")


@dataclass
class StepResult:
    """The result of one iteration: its input centres, their squared errors and the resulting clusters."""

    centres: np.ndarray
    sse: np.ndarray
    clusters: WeightedPoints
    n_moved: int | None

    def scaled(self, factor: float) -> StepResult:
        coords = self.clusters.coords * factor
        scatter = self.clusters.scatter * factor * factor
        clusters = replace(self.clusters, coords=coords, scatter=scatter)
        return StepResult(
            self.centres * factor, self.sse * factor * factor, clusters, self.n_moved
        )

    def leaves_centres_in_place(self) -> bool:
        """Return whether the new means equal the centres, up to rounding error from a different summation order."""
        radii = np.sqrt(
            self.sse / np.where(self.clusters.weight > 0, self.clusters.weight, 1.0)
        )
        scale = np.abs(self.centres) + np.nan_to_num(radii, posinf=0)[:, None]
        return bool(
            (
                np.abs(self.clusters.coords - self.centres)
                <= _ROUNDING_TOLERANCE * scale
            ).all()
        )


@dataclass
class FitState:
    """A fit in progress. ``previous`` holds the centres used for the current labels; ``sizes``, the cluster sizes."""

    centres: np.ndarray
    rules: FitOptions = FitOptions()
    previous: np.ndarray | None = None
    sizes: np.ndarray | None = None
    n_steps: int = 0
    status: str = RUNNING
    wants_refill: bool = False
    steps: list[StepResult] = field(default_factory=list)

    @classmethod
    def from_bytes(cls, data: bytes) -> FitState:
        state = pickle.loads(data)
        steps = [
            StepResult(**{**step, "clusters": WeightedPoints(**step["clusters"])})
            for step in state["steps"]
        ]
        return cls(**{**state, "rules": FitOptions(**state["rules"]), "steps": steps})

    def to_bytes(self) -> bytes:
        """Serialize the state so another task in the same job can resume it. Only the latest steps are kept."""
        return pickle.dumps(
            asdict(replace(self, steps=self.steps[-_MAX_CYCLE_LENGTH:]))
        )

    @property
    def last(self) -> StepResult:
        return self.steps[-1]

    @property
    def is_settled(self) -> bool:
        """Whether the fit has converged or entered a cycle."""
        return self.status in (CONVERGED, CYCLING)

    @property
    def outcome(self) -> WeightedPoints:
        """The final centres, with the count, weight and squared error of their members."""
        if not self.steps:
            return WeightedPoints(self.centres, *np.zeros((3, len(self.centres))))
        clusters = self.last.clusters
        if self.rules.tolerance and not self.rules.look_ahead:
            # Skip the final centre update so that the members are exactly the points nearest to each centre.
            return WeightedPoints(
                self.last.centres, clusters.n, clusters.weight, self.last.sse
            )
        return clusters

    def scaled(self, factor: float) -> FitState:
        """Return this finished fit with coordinates scaled by ``factor``. Squared errors may overflow to infinity."""
        with np.errstate(over="ignore"):
            steps = [step.scaled(factor) for step in self.steps]
        return replace(
            self,
            centres=self.centres * factor,
            previous=self.previous * factor,
            steps=steps,
        )

    def record(
        self,
        points: WeightedPoints,
        labels: np.ndarray,
        d2: np.ndarray,
        n_moved: int | None,
    ) -> None:
        """Apply one iteration, given each point's label and squared distance, and the reassignment count if known."""
        clusters = points.merge(labels, self.centres)
        sse = np.bincount(
            labels, points.scatter + points.weight * d2, len(self.centres)
        )
        step = StepResult(self.centres, sse, clusters, n_moved)
        if (
            n_moved is None
            and np.array_equal(clusters.n, self.sizes)
            and step.leaves_centres_in_place()
        ):
            step.n_moved = 0
        self.steps.append(step)
        self.previous = self.centres
        self.centres = clusters.coords
        self.sizes = clusters.n
        self.n_steps += 1
        if self.rules.on_empty == "keep" or clusters.n.all():
            self._stop_if_done(may_converge=True)
        elif self.rules.on_empty == "stop":
            self.status = EMPTY_CLUSTER
        else:
            self.wants_refill = True

    def step(
        self, points: WeightedPoints, previous_labels: np.ndarray | None
    ) -> np.ndarray:
        """Run one iteration over ``points`` and return the new labels."""
        labels, d2 = nearest(points.coords, self.centres)
        moved_counts = (
            points.n if previous_labels is None else points.n[labels != previous_labels]
        )
        self.record(points, labels, d2, int(moved_counts.sum()))
        return labels

    def refill(self, labels: np.ndarray, farthest_points: np.ndarray) -> None:
        """Relocate the centres of empty clusters to ``farthest_points``, which has one point per splittable cluster."""
        sse_order = np.argsort(-self.last.clusters.scatter[labels], kind="stable")
        empty_labels = np.flatnonzero(self.last.clusters.n == 0)[: len(sse_order)]
        self.centres = self.centres.copy()
        self.centres[empty_labels] = farthest_points[sse_order[: len(empty_labels)]]
        self.wants_refill = False
        self._stop_if_done(may_converge=not len(empty_labels))

    def finish(self, points: WeightedPoints) -> FitState:
        """Iterate until the fit stops. ``points`` must contain all of the fit's data."""
        labels = None
        while self.status == RUNNING:
            labels = self.step(points, labels)
            if self.wants_refill:
                self.refill(*_farthest_members(points.coords, labels, self.previous))
        return self

    def _stop_if_done(self, may_converge: bool) -> None:
        if may_converge and self._is_still():
            self.status = CONVERGED
        elif self._is_circling():
            self.status = CYCLING
        elif may_converge and self._last_step_was_needless():
            self.steps.pop()
            self.centres = self.last.clusters.coords
            self.previous = self.last.centres
            self.n_steps, self.status = self.n_steps - 1, CONVERGED
        elif self.rules.max_iter is not None and self.n_steps >= self.rules.max_iter:
            self.status = MAX_ITER

    def _is_still(self) -> bool:
        step = self.last
        if step.n_moved == 0 or not self.rules.tolerance:
            return step.n_moved == 0
        sse_reduction = step.clusters.weight @ np.square(
            step.clusters.coords - step.centres
        ).sum(axis=1)
        return sse_reduction <= (
            0 if self.rules.look_ahead else self.rules.tolerance * step.sse.sum()
        )

    def _is_circling(self) -> bool:
        """Return whether the centres repeat those of a recent iteration.

        Exact arithmetic never cycles, but points that differ only by rounding error can swap labels indefinitely.
        """
        return any(
            np.array_equal(step.centres, self.last.centres)
            for step in self.steps[-_MAX_CYCLE_LENGTH:-1]
        )

    def _last_step_was_needless(self) -> bool:
        if not self.rules.look_ahead or len(self.steps) < 2:
            return False
        before = self.steps[-2].clusters
        after = self.last.clusters
        same_clusters = np.array_equal(before.n > 0, after.n > 0)
        return (
            same_clusters
            and after.scatter.sum() >= (1 - self.rules.tolerance) * before.scatter.sum()
        )


def _farthest_members(
    coords: np.ndarray, labels: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(np.square(coords - centres[labels]).sum(axis=1), kind="stable")
    farthest = np.zeros(len(centres), dtype=np.int64)
    farthest[labels[order]] = order
    splittable_labels = np.unique(
        labels[(coords != coords[farthest[labels]]).any(axis=1)]
    )
    return splittable_labels, coords[farthest[splittable_labels]]
