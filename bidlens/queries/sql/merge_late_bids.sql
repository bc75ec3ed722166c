-- uses: first_deliveries
SELECT
    eventDay,
    count(*) FILTER (firstFolder < DATE '2024-03-11') AS rowsBefore,
    count(*) FILTER (firstFolder >= DATE '2024-03-11') AS rowsAdded,
    count(*) AS rowsAfter
FROM first_deliveries
GROUP BY eventDay
