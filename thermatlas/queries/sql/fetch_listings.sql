SELECT url, year, html FROM current_listings
