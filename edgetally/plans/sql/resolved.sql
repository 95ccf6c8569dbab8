-- The downloads whose release is known.
-- uses: all_downloads
SELECT * FROM all_downloads WHERE release IS NOT NULL
