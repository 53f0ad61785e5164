SELECT id, name, price FROM products
