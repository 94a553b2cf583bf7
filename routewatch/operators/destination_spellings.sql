-- Title-cased destinations coming from several raw spellings.
-- needs: traffic_master
SELECT destination, count(DISTINCT LSN_2) AS spellings, count(*) AS records FROM traffic_master
GROUP BY destination HAVING count(DISTINCT LSN_2) > 1
