"""Small landed inputs built in the tests. All values are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pitchlab.schemas import LANDED_METADATA_DDL, LANDED_TRACKING_DDL, struct_type

DELIVERED = datetime(2024, 1, 6, 18, 0, 0)


def sample(x, y, obj, track=None, z=None, visible=None):
    return {"z": z, "y": y, "x": x, "is_visible": visible, "trackable_object": obj,
            "track_id": obj if track is None else track}


def tracking_line(line_no, timestamp, period, frame, data, possession=None,
                  source="landing/tracking/10000_tracking.json", modified=DELIVERED):
    return {
        "source_file": source, "file_modified": modified, "line_no": line_no,
        "timestamp": timestamp, "image_corners_projection": None, "period": period,
        "frame": frame, "possession": possession, "data": data,
    }


def frames_df(spark: SparkSession, lines: list[dict]) -> DataFrame:
    return spark.createDataFrame(lines, struct_type(LANDED_TRACKING_DDL))


def player(pid, team, obj, **kw):
    base = {"gender": None, "birthday": None, "short_name": f"P{pid}", "first_name": None,
            "id": pid, "own_goal": None, "team_player_id": None, "injured": None,
            "red_card": None, "end_time": None, "yellow_card": None, "number": None,
            "trackable_object": obj, "team_id": team, "start_time": None, "goal": None,
            "last_name": None, "player_role": None}
    base.update(kw)
    return base


def document(game_id, players, line_no=1, modified=DELIVERED, doc_id=None, home=(1, "North"),
             away=(2, "South"), scores=(2, 1), sides=("left_to_right", "right_to_left"),
             ball=55, pitch=(105, 68)):
    names = [f.name for f in struct_type(LANDED_METADATA_DDL).fields]
    doc = dict.fromkeys(names)
    doc.update({
        "source_file": f"landing/metadata/{game_id}_metadata.json", "file_modified": modified,
        "line_no": line_no, "id": game_id if doc_id is None else doc_id,
        "date_time": datetime(2024, 1, 6, 15, 0),
        "home_team": {"acronym": None, "short_name": None, "name": home[1], "id": home[0]},
        "away_team": {"acronym": None, "short_name": None, "name": away[1], "id": away[0]},
        "home_team_score": scores[0], "away_team_score": scores[1],
        "home_team_side": list(sides) if sides is not None else None,
        "ball": {"trackable_object": ball},
        "competition_edition": {"name": "League 2024", "season": None,
                                "competition": {"name": "League", "area": None, "id": 7}, "id": 70},
        "players": players, "pitch_length": pitch[0], "pitch_width": pitch[1],
    })
    return doc


def sheets_df(spark: SparkSession, docs: list[dict]) -> DataFrame:
    return spark.createDataFrame(docs, struct_type(LANDED_METADATA_DDL))


def tiny_game(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """One game: a frame before kick-off, a frame with four objects, and a
    frame with one invisible sample; four listed players, one of neither team."""
    lines = [
        tracking_line(1, None, None, 0, []),
        tracking_line(2, "00:00:00.10", 1, 1, [
            sample(0.0, 0.0, 55, z=1.5), sample(3.0, 4.0, 101), sample(6.0, 8.0, 102),
            sample(-3.0, -4.0, 109),
        ], possession={"trackable_object": 101, "group": "home"}),
        tracking_line(3, "00:00:00.60", 1, 2, [sample(3.0, 5.0, 101, visible=False)]),
    ]
    players = [
        player(1, 1, 101, birthday=datetime(2000, 2, 29).date(), start_time="00:00:00"),
        player(2, 1, 102), player(3, 1, 110), player(4, 9, 111),
    ]
    return frames_df(spark, lines), sheets_df(spark, [document(10000, players)])
