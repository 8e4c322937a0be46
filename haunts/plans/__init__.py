"""The app's jobs: star build, dashboard metrics, similarity, engagement, validation, warehouse upkeep."""
