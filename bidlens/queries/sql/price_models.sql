SELECT * FROM saved_models WHERE target = 'price'
