WITH delivered AS {{delivered_text}}
SELECT * FROM {{typed_with_coordinates:delivered}} WHERE NOT is_long
