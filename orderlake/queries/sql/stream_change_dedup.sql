SELECT * REPLACE (price::DOUBLE AS price) FROM {{changes}}
