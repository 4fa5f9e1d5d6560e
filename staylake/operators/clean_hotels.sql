-- Silver hotels: every raw row except those whose country is exactly 'XX'.
SELECT hotel_id, hotel_name, stars, country
FROM hotels
WHERE country IS DISTINCT FROM 'XX'
