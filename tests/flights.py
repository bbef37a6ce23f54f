"""A small synthetic fleet with straight-line trajectories and landings that a model can learn."""

import math
import random

from tests.support import START, snapshot_name, make_state

POLL_S = 90


def make_fleet_states(aircraft=40, polls=12):
    rng = random.Random(5)
    rows = []
    for aircraft_index in range(aircraft):
        latitude = rng.uniform(44, 45)
        longitude = rng.uniform(17, 18)
        course = rng.uniform(0, 360)
        cruise_speed = rng.uniform(50, 100)
        altitude = rng.uniform(300, 5000)
        vertical_rate = rng.choice([-5.0, -4.0, 0.0])
        for poll in range(polls):
            landed = altitude <= 0
            speed = 0.0 if landed else cruise_speed
            rows.append(
                make_state(
                    1000 * poll + aircraft_index,
                    icao24=f"f{aircraft_index:05x}",
                    last_contact=START + POLL_S * poll,
                    source_snapshot=snapshot_name(poll),
                    latitude=round(latitude, 4),
                    longitude=round(longitude, 4),
                    baro_altitude=None if landed else altitude,
                    geo_altitude=None if landed else altitude + 20,
                    vertical_rate=None if landed else vertical_rate,
                    velocity=speed,
                    true_track=course,
                    on_ground=landed,
                )
            )
            step_deg = speed * POLL_S / 111_320
            longitude += (
                step_deg
                * math.sin(math.radians(course))
                / math.cos(math.radians(latitude))
            )
            latitude += step_deg * math.cos(math.radians(course))
            altitude += vertical_rate * POLL_S
    return rows
