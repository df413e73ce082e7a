SELECT month::INT AS month, ['Zima', 'Wiosna', 'Lato', 'Jesień'][month % 12 // 3 + 1] AS season
FROM range(1, 13) AS months(month)
