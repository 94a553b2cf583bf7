-- Monthly rows stamped with the chosen release.
-- needs: monthly_indicators, chosen_release
SELECT m.date, m.segment_label, r.source_label, r.source_updated_at, r.source_url FROM monthly_indicators m, chosen_release r
