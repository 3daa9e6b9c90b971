"""League systems: competitions that are linked by teams moving between them."""

from pyspark.sql import DataFrame

from matchledger.functions.expressions import named_columns
from matchledger.operators.frames import union_all
from matchledger.operators.graphs import connected_components
from matchledger.operators.hot_keys import join_summary
from matchledger.sources.scratch import materialize


def find_league_systems(matches: DataFrame) -> DataFrame:
    """Return each competition's league system, identified by its smallest code, and system size.

    Systems are connected components. Each team adds edges only from its anchor (its smallest
    competition code) to its other competitions, rather than between every pair.
    """
    memberships = materialize(
        matches.selectExpr(
            "competition_code", "explode(array(home_team_id, away_team_id)) AS team_id"
        ).distinct()
    )
    valid_memberships = memberships.where("team_id IS NOT NULL")
    anchors = valid_memberships.groupBy("team_id").agg(
        *named_columns(anchor="min(competition_code)")
    )
    edges = join_summary(valid_memberships, anchors, ["team_id"]).select(
        *named_columns(a="anchor", b="competition_code")
    )
    components = connected_components(edges).withColumnRenamed(
        "node", "competition_code"
    )

    anchor_memberships = anchors.withColumnRenamed("anchor", "competition_code")
    competitions = materialize(
        union_all([memberships.select("competition_code"), anchor_memberships])
        .groupBy("competition_code")
        .agg(*named_columns(anchored_teams="count(team_id)"))
        .join(components, "competition_code", "left")
        .selectExpr(
            "* EXCEPT (component)", "coalesce(component, competition_code) AS component"
        )
    )
    system_aggs = {
        "system_code": "min(competition_code)",
        "n_competitions": "count(*)",
        "n_teams": "sum(anchored_teams)",
    }
    systems = competitions.groupBy("component").agg(*named_columns(**system_aggs))
    return join_summary(competitions, systems, ["component"]).select(
        "competition_code", *system_aggs
    )
