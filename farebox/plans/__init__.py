"""The study's jobs: each public function takes ``(spark, data_dir)`` and returns a DataFrame.

``curate`` ingests, cleans, trims and enriches trips; ``analyse`` summarises earnings and
demand; ``model`` builds the model frame and fits and scores regressions; ``maps`` prepares
zone layers; ``store`` writes the curated table; ``live`` runs the streaming jobs.
"""
