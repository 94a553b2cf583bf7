-- The release with the latest publication date.
-- needs: archive_releases
SELECT source_label, strftime(updated_at, '%Y-%m-%d') AS source_updated_at, source_url FROM archive_releases
ORDER BY updated_at DESC, release_id DESC LIMIT 1
