SELECT feed, count(*) AS row_count FROM row_fates GROUP BY feed
