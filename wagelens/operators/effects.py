"""Regional pay controlling for job title: a least-squares fit of salary on title and region fixed effects.

Given the region effects, a title's optimal effect is its mean residual. Substituting that leaves one linear equation
per region, `L x = lead`: `lead` sums the deviations of the region's salaries from their title means, and `L` is the
Laplacian of the graph in which shared titles connect regions. This determines `x` up to a constant per connected
component.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagelens.frames import drop_nulls
from wagelens.functions.salaries import is_plausible
from wagelens.operators.offers import (
    SALARY_COLUMN,
    filter_known_regions,
    compute_salary_sums,
)
from wagelens.session import materialize

_TOLERANCE = 1e-12


def estimate_region_pay_effects(offers: DataFrame) -> DataFrame:
    """Return each known region's mean offer and its `adjusted_offer`, which controls for the mix of job titles.

    The offers are scanned once. The system is solved by conjugate gradients, with one pass per iteration over the
    counts per region and shared title. Regions that share their common titles converge in about ten iterations.
    """
    valid_offers = drop_nulls(filter_known_regions(offers), "job_title").filter(
        is_plausible(F.col(SALARY_COLUMN))
    )
    title_window = Window.partitionBy("job_title")
    title_region_sums = materialize(
        compute_salary_sums(valid_offers, "job_title", "region").withColumns(
            {
                "title_offers": F.sum("offers").over(title_window),
                "title_sum": F.sum("salary_sum").over(title_window),
            }
        )
    )
    demeaned_sum = F.col("salary_sum") - F.col("title_sum") * (
        F.col("offers") / F.col("title_offers")
    )
    region_stats = title_region_sums.groupBy("region").agg(
        F.sum("offers").alias("offers"),
        (F.sum("salary_sum") / F.sum("offers")).alias("avg_offer"),
        F.sum(demeaned_sum).alias("lead"),
    )
    return _solve_conjugate_gradient(
        materialize(region_stats),
        title_region_sums.filter(F.col("offers") < F.col("title_offers")),
    )


def _solve_conjugate_gradient(
    region_stats: DataFrame, shared_titles: DataFrame
) -> DataFrame:
    """Solve by conjugate gradients, with one reduction per iteration (Chronopoulos and Gear, 1989).

    Starts from the unadjusted means. Preconditioning the residuals by 1 / offers preserves the mean of each
    connected component.
    """

    def apply_laplacian(state: DataFrame) -> DataFrame:
        """Add `image`, the matrix-vector product of the Laplacian and `probe`."""
        weighted_probe = F.col("offers") * F.col("probe")
        title_term = (
            F.sum(weighted_probe).over(Window.partitionBy("job_title"))
            * F.col("offers")
            / F.col("title_offers")
        )
        contributions = shared_titles.join(
            state.select("region", "probe"), "region"
        ).select("region", (weighted_probe - title_term).alias("image"))
        combined = state.withColumn("image", F.lit(0.0)).unionByName(
            contributions, allowMissingColumns=True
        )
        return materialize(
            combined.groupBy("region").agg(
                *[F.sum(name).alias(name) for name in combined.columns[1:]]
            )
        )

    solution, residual, probe, matvec = map(
        F.col, ("adjusted_offer", "residual", "probe", "image")
    )
    state = apply_laplacian(
        region_stats.withColumns(
            {"adjusted_offer": F.col("avg_offer"), "probe": F.col("avg_offer")}
        )
    )
    num_regions, error_threshold = state.agg(
        F.count("*"), F.sum(F.col("offers") * (solution * _TOLERANCE) ** 2)
    ).first()
    state = state.withColumns(
        {
            "residual": F.col("lead") - matvec,
            "direction": F.lit(0.0),
            "effect": F.lit(0.0),
        }
    )
    previous_error, step_size = float("inf"), 1.0
    for _ in range(10 * num_regions + 1):
        state = apply_laplacian(state.withColumn("probe", residual / F.col("offers")))
        error, curvature = state.agg(
            F.sum(residual * probe), F.sum(matvec * probe)
        ).first()
        if not num_regions or error <= error_threshold:
            return state.select("region", "offers", "avg_offer", "adjusted_offer")
        beta = error / previous_error
        previous_error = error
        step_size = error / (curvature - beta * error / step_size)
        direction = probe + F.col("direction") * beta
        direction_matvec = matvec + F.col("effect") * beta
        updates = {
            "adjusted_offer": solution + direction * step_size,
            "residual": residual - direction_matvec * step_size,
        }
        state = state.withColumns(
            {**updates, "direction": direction, "effect": direction_matvec}
        )
    raise ArithmeticError("The region levels did not converge.")
